-- The staging tests, counted per run.
-- uses: stg_companyfacts
SELECT
    run_date,
    count(*) AS n_rows,
    count(*) - count(period_end_date) AS null_periods,
    count(*) - count(concept) AS null_concepts,
    count(*) - count(value) AS null_values,
    count(*) FILTER (period_end_date IS NULL OR concept IS NULL) AS failing_rows,
    failing_rows = 0 AS passed
FROM stg_companyfacts
GROUP BY run_date
