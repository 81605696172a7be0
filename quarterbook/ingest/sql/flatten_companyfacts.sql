-- The observations of the selected concepts that name a period.
-- uses: document_observations, select_concepts
SELECT
    fetch_id, concept, unit, position, cik,
    coalesce(
        nullif(observation ->> '$.end', ''),
        CASE WHEN json_extract(observation, '$.fy')::varchar NOT IN ('""', '0', '0.0')
            THEN observation ->> '$.fy' END
    ) AS period_end_date,
    CASE
        WHEN regexp_full_match(observation ->> '$.val', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(observation ->> '$.val' AS double))
        THEN try_cast(observation ->> '$.val' AS double)
    END AS val,
    observation ->> '$.accn' AS accn,
    observation ->> '$.fy' AS fy,
    observation ->> '$.fp' AS fp,
    observation ->> '$.form' AS form,
    observation ->> '$.filed' AS filed
FROM document_observations
SEMI JOIN select_concepts USING (fetch_id, concept)
WHERE period_end_date IS NOT NULL
