-- Each ticker that a company has been fetched under, and what became of it.
-- uses: stg_submissions
WITH spells AS (
    SELECT ticker, cik, min(run_date) AS first_seen, max(run_date) AS last_seen
    FROM stg_submissions
    WHERE ticker <> ''
    GROUP BY ticker, cik
)
SELECT
    *,
    CASE
        WHEN last_seen < max(last_seen) OVER (PARTITION BY ticker) THEN 'passed_on'
        WHEN last_seen < max(last_seen) OVER (PARTITION BY cik) THEN 'replaced'
        ELSE 'current'
    END AS status
FROM spells
