-- For each facts document, the concepts of the first rule that finds any.
-- uses: document_concepts
WITH candidates AS (
    SELECT fetch_id, concept, 1 AS rule, 'target' AS mode
    FROM document_concepts
    WHERE concept IN (
        'us-gaap:Revenues', 'us-gaap:SalesRevenueNet', 'us-gaap:CostOfRevenue',
        'us-gaap:GrossProfit', 'us-gaap:NetIncomeLoss', 'us-gaap:EarningsPerShareDiluted'
    )
    UNION
    SELECT fetch_id, concept, 2, 'keyword'
    FROM document_concepts
    JOIN (VALUES ('revenue|sales'), ('income|earnings')) AS kinds(words)
        ON regexp_matches(lower(concept), words)
    QUALIFY row_number() OVER (PARTITION BY fetch_id, words ORDER BY position) <= 2
    UNION
    SELECT fetch_id, concept, 3, 'first' FROM document_concepts WHERE position < 5
    UNION
    SELECT fetch_id, NULL, 4, 'none' FROM companyfacts_docs
)
SELECT fetch_id, concept, cik, mode
FROM candidates
JOIN companyfacts_docs USING (fetch_id)
QUALIFY rule = min(rule) OVER (PARTITION BY fetch_id)
