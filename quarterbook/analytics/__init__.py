"""Reports on revenue, financial statements, filings and warehouse costs."""
