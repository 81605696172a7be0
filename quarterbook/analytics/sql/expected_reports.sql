-- When each company's next periodic report is expected, as of 1 March 2025.
-- uses: stg_submissions
WITH reports AS (
    SELECT cik, report_period, min(filed) - report_period AS delay
    FROM stg_submissions
    WHERE form IN ('10-Q', '10-K') AND report_period <= filed
    GROUP BY cik, report_period
)
SELECT
    cik,
    max(report_period) AS last_period,
    last_fetched,
    ceil(median(delay))::integer AS usual_delay,
    last_period + 91 + usual_delay AS expected_on,
    CASE
        WHEN expected_on + 45 < last_fetched THEN 'overdue'
        WHEN expected_on <= DATE '2025-03-01' THEN 'due'
        ELSE 'waiting'
    END AS status
FROM reports
JOIN (SELECT cik, max(run_date) AS last_fetched FROM raw_submissions GROUP BY cik) USING (cik)
GROUP BY cik, last_fetched
