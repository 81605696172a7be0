-- The keys on which the append-only table and a full build disagree.
-- uses: fact_incremental_append, fact_full_build
SELECT
    coalesce(appended.cik, rebuilt.cik) AS cik,
    coalesce(appended.concept, rebuilt.concept) AS concept,
    coalesce(appended.period_end_date, rebuilt.period_end_date) AS period_end_date,
    CASE
        WHEN appended.cik IS NULL THEN 'missing'
        WHEN rebuilt.cik IS NULL THEN 'extra'
        WHEN appended.value IS DISTINCT FROM rebuilt.value THEN 'stale'
        WHEN appended.unit IS DISTINCT FROM rebuilt.unit THEN 'stale'
    END AS status,
    appended.value AS stored_value,
    rebuilt.value AS rebuilt_value,
    appended.accn AS stored_accn,
    rebuilt.accn AS rebuilt_accn
FROM fact_incremental_append AS appended
FULL JOIN fact_full_build AS rebuilt
    ON appended.cik = rebuilt.cik
    AND appended.concept IS NOT DISTINCT FROM rebuilt.concept
    AND appended.period_end_date IS NOT DISTINCT FROM rebuilt.period_end_date
WHERE status IS NOT NULL
