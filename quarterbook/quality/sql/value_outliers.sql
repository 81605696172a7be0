-- The dollar figures over a hundred times the median size of their series.
-- uses: fact_full_build
SELECT
    cik, concept, period_end_date, value,
    median(abs(value)) OVER series AS typical,
    abs(value) / typical AS ratio
FROM fact_full_build
WHERE unit IN ('USD', 'usd') AND concept IS NOT NULL AND period_end_date IS NOT NULL AND value <> 0
WINDOW series AS (PARTITION BY cik, concept)
QUALIFY count(*) OVER series >= 8 AND abs(value) > 100 * typical
