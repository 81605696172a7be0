-- How many companies offer and keep each concept, going by their newest document with any.
-- uses: available_concepts, select_concepts
WITH newest AS (
    SELECT DISTINCT ON (cik) fetch_id
    FROM companyfacts_docs
    SEMI JOIN available_concepts USING (fetch_id)
    ORDER BY run_date DESC, fetch_id DESC
)
SELECT
    concept,
    count(*) AS n_companies,
    count(mode) AS n_selected,
    sum(n_observations)::bigint AS n_observations,
    count(*) / (SELECT count(*) FROM newest) AS company_share
FROM newest
JOIN available_concepts USING (fetch_id)
LEFT JOIN select_concepts USING (fetch_id, concept)
GROUP BY concept
