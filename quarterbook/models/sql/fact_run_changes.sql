-- The difference between the fact tables of consecutive runs.
-- uses: facts_after_each_run
WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS run_before
    FROM (SELECT DISTINCT run_date FROM raw_companyfacts)
),
earlier AS (SELECT * FROM runs JOIN facts_after_each_run ON built_on = run_before),
later AS (SELECT * FROM runs JOIN facts_after_each_run ON built_on = run_date)
SELECT
    coalesce(later.run_date, earlier.run_date) AS run_date,
    coalesce(later.cik, earlier.cik) AS cik,
    coalesce(later.concept, earlier.concept) AS concept,
    coalesce(later.period_end_date, earlier.period_end_date) AS period_end_date,
    CASE
        WHEN earlier.run_date IS NULL THEN 'insert'
        WHEN later.run_date IS NULL THEN 'delete'
        ELSE 'update'
    END AS change,
    earlier.value AS old_value,
    later.value AS new_value,
    later.unit AS new_unit,
    later.accn AS new_accn
FROM earlier
FULL JOIN later
    ON earlier.run_date = later.run_date
    AND earlier.cik = later.cik
    AND earlier.concept IS NOT DISTINCT FROM later.concept
    AND earlier.period_end_date IS NOT DISTINCT FROM later.period_end_date
WHERE change <> 'update'
    OR earlier.value IS DISTINCT FROM later.value
    OR earlier.unit IS DISTINCT FROM later.unit
    OR earlier.accn IS DISTINCT FROM later.accn
