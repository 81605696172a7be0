-- The first run's fact table, with April 2022 to September 2023 taken from a full build.
-- uses: facts_after_each_run, fact_full_build
SELECT * EXCLUDE (built_on), false AS rebuilt
FROM facts_after_each_run
WHERE built_on = (SELECT min(run_date) FROM raw_companyfacts)
    AND (period_end_date BETWEEN DATE '2022-04-01' AND DATE '2023-09-30') IS NOT TRUE
UNION ALL
SELECT *, true
FROM fact_full_build
WHERE period_end_date BETWEEN DATE '2022-04-01' AND DATE '2023-09-30'
