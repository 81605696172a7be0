-- The reports that differ from the report before them.
-- uses: stg_companyfacts
WITH reports AS (
    SELECT DISTINCT ON (cik, concept, unit, period_end_date, filed)
        cik, concept, unit, period_end_date, filed, accn, value
    FROM stg_companyfacts
    WHERE concept IS NOT NULL AND unit IS NOT NULL AND period_end_date IS NOT NULL
        AND filed IS NOT NULL AND value IS NOT NULL
    ORDER BY accn, value
)
SELECT
    *,
    lag(value) OVER series AS previous_value,
    lag(filed) OVER series AS previous_filed,
    (value - previous_value) / nullif(abs(previous_value), 0) AS change_ratio
FROM reports
WINDOW series AS (PARTITION BY cik, concept, unit, period_end_date ORDER BY filed)
QUALIFY value <> previous_value
