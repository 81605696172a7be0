-- The three expectations on the fact table, and the verdict over them.
-- uses: fact_full_build
WITH checks(check_name, element_count, unexpected_count) AS (
    SELECT 'period_end_date_not_null', count(*), count(*) - count(period_end_date)
    FROM fact_full_build
    UNION ALL
    SELECT 'concept_not_null', count(*), count(*) - count(concept)
    FROM fact_full_build
    UNION ALL
    SELECT 'value_is_double', count(*), count(*) FILTER (typeof(value) <> 'DOUBLE')
    FROM fact_full_build
)
SELECT
    *,
    100 * unexpected_count / nullif(element_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success
FROM (
    SELECT * FROM checks
    UNION ALL
    SELECT 'overall', count(*), count(*) FILTER (unexpected_count > 0) FROM checks
)
