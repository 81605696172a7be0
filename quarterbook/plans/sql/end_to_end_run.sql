-- The fact table built from the ingested facts that pass the staging tests.
-- uses: ingested_facts AS raw_companyfacts, fact_full_build, flatten_submissions
SELECT
    *,
    cik IN (
        SELECT watched.cik
        FROM watched_fetches AS watched
        JOIN flatten_submissions ON fetch_id = submissions_fetch
        WHERE accession_no IS NOT NULL
    ) AS known_company
FROM fact_full_build
WHERE period_end_date IS NOT NULL AND concept IS NOT NULL
