-- Each company's last trailing sum.
-- uses: ttm_revenue
SELECT DISTINCT ON (cik)
    cik, period_end_date, ttm_revenue,
    least(count(*) OVER (PARTITION BY cik), 4)::integer AS n_rows
FROM ttm_revenue
ORDER BY period_end_date DESC, concept DESC
