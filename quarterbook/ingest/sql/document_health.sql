-- The faulty documents, each with its first problem.
WITH documents AS (
    SELECT 'companyfacts' AS kind, *, try_cast(body AS json) AS doc FROM companyfacts_docs
    UNION ALL
    SELECT 'submissions', *, try_cast(body AS json) FROM submissions_docs
),
measured AS (
    SELECT
        *,
        list_transform(
            ['accessionNumber', 'form', 'filingDate', 'reportDate'],
            lambda name: coalesce(json_array_length(doc, '$.filings.recent.' || name), 0)
        ) AS lengths,
        json_type(doc, '$.facts.*') AS namespaces
    FROM documents
)
SELECT
    kind, fetch_id, cik, run_date,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN kind = 'companyfacts' AND len(namespaces) = 0 THEN 'empty'
        WHEN kind = 'companyfacts' AND list_distinct(namespaces) <> ['OBJECT'] THEN 'bad_namespace'
        WHEN kind = 'submissions' AND lengths[1] = 0 THEN 'empty'
        WHEN kind = 'submissions' AND list_unique(lengths) > 1 THEN 'ragged'
    END AS problem
FROM measured
WHERE problem IS NOT NULL
