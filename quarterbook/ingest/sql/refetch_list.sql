-- The watched companies whose last document of a kind is missing or faulty.
-- uses: select_companies, document_health
WITH fetches AS (
    SELECT 'companyfacts' AS kind, fetch_id, cik, run_date FROM companyfacts_docs
    UNION ALL
    SELECT 'submissions', fetch_id, cik, run_date FROM submissions_docs
)
SELECT
    cik,
    kind,
    if(count(fetch_id) = 0, 'missing', last(problem ORDER BY run_date, fetch_id)) AS reason,
    max(run_date) AS last_fetched,
    max(run_date) FILTER (problem IS NULL) AS last_sound
FROM (SELECT DISTINCT cik, unnest(['companyfacts', 'submissions']) AS kind FROM select_companies)
LEFT JOIN fetches USING (cik, kind)
LEFT JOIN document_health USING (cik, kind, fetch_id, run_date)
GROUP BY cik, kind
HAVING reason IS NOT NULL
