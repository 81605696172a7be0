-- Each concept of each facts document, numbered in the order of the text, with its units.
WITH namespaces AS (
    SELECT fetch_id, cik, member.id AS place, member.key AS name, member.value AS facts
    FROM companyfacts_docs, json_each(try_cast(body AS json), '$.facts') AS member
    WHERE json_type(try_cast(body AS json), '$.facts') = 'OBJECT' AND member.type = 'OBJECT'
)
SELECT
    fetch_id,
    (row_number() OVER (PARTITION BY fetch_id ORDER BY place, fact.id) - 1)::integer AS position,
    cik,
    name || ':' || fact.key AS concept,
    if(json_type(fact.value, '$.units') = 'OBJECT', json_extract(fact.value, '$.units'), '{}')
        AS units
FROM namespaces, json_each(facts) AS fact
