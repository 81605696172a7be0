-- Days from a period's end to its report, by form and filing year.
-- uses: filings_deduplicated
WITH lags AS (
    SELECT
        form,
        year(filed)::integer AS filed_year,
        (filed - report_period)::integer AS days,
        cume_dist() OVER (PARTITION BY form, filed_year ORDER BY days) AS reached
    FROM filings_deduplicated
    WHERE form IN ('10-Q', '10-K') AND filed >= report_period
)
SELECT
    form,
    filed_year,
    count(*) AS n_filings,
    avg(days) AS mean_days,
    min(days) FILTER (reached >= 0.5) AS median_days,
    min(days) FILTER (reached >= 0.9) AS p90_days,
    max(days) AS max_days
FROM lags
GROUP BY form, filed_year
