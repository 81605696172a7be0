-- The neighbouring periods of a series that are over 135 days apart.
-- uses: fact_full_build
SELECT
    cik,
    concept,
    lag(period_end_date) OVER (PARTITION BY cik, concept ORDER BY period_end_date) AS last_period,
    period_end_date AS next_period,
    (next_period - last_period)::integer AS gap_days
FROM fact_full_build
WHERE concept IS NOT NULL AND period_end_date IS NOT NULL AND value IS NOT NULL
QUALIFY gap_days > 135
