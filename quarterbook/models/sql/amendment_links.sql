-- Each amendment with the latest earlier filing of its company, base form and period.
-- uses: filings_deduplicated
SELECT DISTINCT ON (amendment.cik, amendment.accession_no)
    amendment.cik,
    amendment.accession_no,
    amendment.form,
    amendment.filed,
    original.accession_no AS original_accession_no,
    (amendment.filed - original.filed)::integer AS days_after
FROM filings_deduplicated AS amendment
LEFT JOIN filings_deduplicated AS original
    ON original.cik = amendment.cik
    AND original.form || '/A' = amendment.form
    AND original.report_period = amendment.report_period
    AND original.filed <= amendment.filed
WHERE ends_with(amendment.form, '/A')
ORDER BY original.filed DESC, original.accession_no DESC
