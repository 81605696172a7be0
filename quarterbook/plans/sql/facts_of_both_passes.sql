-- The raw facts from each day's first fetches and from its last. The pass stands in for the run.
-- uses: select_companies, flatten_companyfacts
WITH passes AS (
    SELECT cik, unnest([1, 2]) AS pass, unnest([min(fetch_id), max(fetch_id)]) AS fetch_id
    FROM companyfacts_docs
    GROUP BY cik, run_date
)
SELECT
    cik, ticker, concept, unit, period_end_date, val::varchar AS val, accn, fy, fp, form, filed,
    pass AS run_date
FROM passes
JOIN select_companies USING (cik)
JOIN flatten_companyfacts USING (fetch_id, cik)
