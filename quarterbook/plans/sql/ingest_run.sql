-- The lines that ingest lands per run and ticker.
-- uses: watched_fetches, flatten_submissions, flatten_companyfacts
SELECT
    run_date, ticker, cik,
    (SELECT count(*) FROM flatten_submissions WHERE fetch_id = submissions_fetch)
        AS submission_rows,
    (SELECT count(*) FROM flatten_companyfacts WHERE fetch_id = facts_fetch) AS fact_rows,
    coalesce((SELECT min(mode) FROM select_concepts WHERE fetch_id = facts_fetch), 'none') AS mode
FROM watched_fetches
