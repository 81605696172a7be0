-- The fact table from each day's first fetches, compared with that from its last.
-- uses: facts_of_both_passes AS raw_companyfacts, ranked_observations
WITH judged AS (
    SELECT *, run_date AS pass, {'value': value, 'unit': unit, 'accn': accn} AS figure,
        quarterly AND place = min(place) OVER (PARTITION BY run_date, cik, concept, period_end_date)
            AS is_fact
    FROM ranked_observations
),
compared AS (
    SELECT cik, concept, period_end_date,
        first(figure) FILTER (is_fact AND pass = 1) AS earlier,
        first(figure) FILTER (is_fact AND pass = 2) AS later,
        count(*) FILTER (pass = 2) AS raw_rows
    FROM judged
    GROUP BY cik, concept, period_end_date
    HAVING bool_or(is_fact)
)
SELECT
    cik, concept, period_end_date,
    CASE
        WHEN later IS NULL THEN 'withdrawn'
        WHEN earlier IS NULL THEN 'added'
        WHEN earlier IS DISTINCT FROM later THEN 'changed'
        ELSE 'kept'
    END AS status,
    earlier.value AS old_value, later.value AS new_value, raw_rows
FROM compared
