-- The whole first build, and of each later one the periods beyond all that came before.
-- uses: facts_after_each_run
WITH builds AS (
    SELECT built_on, max(period_end_date) AS last_period
    FROM (SELECT DISTINCT run_date AS built_on FROM raw_companyfacts)
    LEFT JOIN facts_after_each_run USING (built_on)
    GROUP BY built_on
),
marks AS (
    SELECT
        built_on,
        count(*) OVER earlier = 0 AS is_first,
        greatest(
            max(last_period) OVER earlier,
            coalesce(first_value(last_period) OVER earlier, DATE '2000-01-01')
        ) AS mark
    FROM builds
    WINDOW earlier AS (ORDER BY built_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT candidate.*
FROM facts_after_each_run AS candidate
JOIN marks USING (built_on)
WHERE is_first OR period_end_date > mark
