-- The filings that figures cite, and the periodic reports that are listed.
-- uses: stg_companyfacts, filings_deduplicated
WITH cited AS (
    SELECT cik, accn AS accession_no, count(DISTINCT concept) AS concepts, max(filed) AS cited_filed
    FROM stg_companyfacts
    WHERE accn IS NOT NULL
    GROUP BY cik, accn
)
SELECT
    cik,
    accession_no,
    CASE
        WHEN copies IS NULL THEN 'facts_only'
        WHEN concepts IS NULL THEN 'filing_only'
        ELSE 'matched'
    END AS status,
    form,
    coalesce(concepts, 0) AS n_concepts,
    cited_filed = filed AS same_filed
FROM cited
FULL JOIN filings_deduplicated USING (cik, accession_no)
WHERE concepts IS NOT NULL OR form IN ('10-Q', '10-K')
