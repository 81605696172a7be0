-- The raw facts that ingest and load make of the documents.
-- uses: watched_fetches, flatten_companyfacts
SELECT
    watched.cik, ticker, concept, unit, period_end_date, val::varchar AS val,
    accn, fy, fp, form, filed, run_date
FROM watched_fetches AS watched
JOIN flatten_companyfacts ON fetch_id = facts_fetch
