-- Each concept of each facts document, with how much data it holds.
-- uses: document_concepts, document_observations
SELECT
    fetch_id, position, cik, concept,
    len(json_keys(units))::integer AS n_units,
    coalesce(n, 0) AS n_observations
FROM document_concepts
LEFT JOIN (SELECT fetch_id, concept, count(*) AS n FROM document_observations GROUP BY ALL)
    USING (fetch_id, concept)
