-- Reported quarters, and differences of spans that share a start and end a quarter apart.
-- uses: document_observations
WITH reports AS (
    SELECT
        cik, concept, fetch_id,
        try_cast(regexp_extract(observation ->> '$.start', '^\d{4}-\d\d-\d\d$') AS date) AS opens,
        try_cast(regexp_extract(observation ->> '$.end', '^\d{4}-\d\d-\d\d$') AS date) AS closes,
        try_cast(regexp_extract(observation ->> '$.filed', '^\d{4}-\d\d-\d\d$') AS date) AS filed,
        try_cast(observation ->> '$.val' AS double) AS val
    FROM document_observations
    WHERE unit = 'USD'
        AND json_type(observation, '$.val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND concept IN (
            'us-gaap:Revenues', 'us-gaap:SalesRevenueNet', 'us-gaap:CostOfRevenue',
            'us-gaap:GrossProfit', 'us-gaap:NetIncomeLoss'
        )
),
spans AS (
    SELECT DISTINCT ON (cik, concept, opens, closes) cik, concept, opens, closes, val
    FROM reports
    WHERE opens IS NOT NULL AND closes IS NOT NULL AND filed IS NOT NULL
    ORDER BY filed DESC, fetch_id DESC, val
),
candidates AS (
    SELECT *, false AS derived, NULL AS part_closes
    FROM spans
    WHERE closes - opens BETWEEN 80 AND 100
    UNION ALL
    SELECT cik, concept, opens, whole.closes, whole.val - part.val, true, part.closes
    FROM spans AS whole
    JOIN spans AS part USING (cik, concept, opens)
    WHERE whole.closes - opens > 100 AND whole.closes - part.closes BETWEEN 80 AND 100
)
SELECT DISTINCT ON (cik, concept, closes)
    cik, concept, closes AS period_end_date, val AS value, derived
FROM candidates
ORDER BY derived, opens DESC, part_closes DESC
