-- Per run and watched ticker, the last fetch of either kind of document.
-- uses: select_companies
SELECT run_date, ticker, cik, facts_fetch, submissions_fetch
FROM (SELECT run_date, cik, max(fetch_id) AS facts_fetch FROM companyfacts_docs GROUP BY ALL)
FULL JOIN (
    SELECT run_date, cik, max(fetch_id) AS submissions_fetch FROM submissions_docs GROUP BY ALL
) USING (run_date, cik)
JOIN select_companies USING (cik)
