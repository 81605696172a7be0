-- The net incomes first filed in 2023, and whether a later report differed.
-- uses: stg_companyfacts
WITH reports AS (
    SELECT cik, period_end_date, filed, min(value) AS value
    FROM stg_companyfacts
    WHERE concept = 'us-gaap:NetIncomeLoss' AND unit = 'USD'
        AND period_end_date IS NOT NULL AND filed IS NOT NULL AND value IS NOT NULL
    GROUP BY cik, period_end_date, filed
)
SELECT cik, period_end_date, min(filed) AS first_filed, count(DISTINCT value) > 1 AS restated
FROM reports
GROUP BY cik, period_end_date
HAVING year(first_filed) = 2023
