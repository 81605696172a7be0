-- Each observation of each facts document, as JSON.
-- uses: document_concepts
SELECT fetch_id, cik, concept, unit, element.key::integer AS position, element.value AS observation
FROM (
    SELECT fetch_id, cik, concept, member.key AS unit, member.value AS series
    FROM document_concepts, json_each(units) AS member
    WHERE member.type = 'ARRAY'
), json_each(series) AS element
