-- Each company's median size and margins.
-- uses: income_statement_wide
SELECT
    cik,
    median(ln(revenue)) AS log_revenue,
    greatest(-1, least(1, median(gross_margin))) AS gross_margin,
    greatest(-1, least(1, median(net_margin))) AS net_margin
FROM income_statement_wide
WHERE gross_margin IS NOT NULL AND net_margin IS NOT NULL
GROUP BY cik
