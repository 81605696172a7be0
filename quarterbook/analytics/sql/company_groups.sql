-- Each company with the smallest company number that reaches it through filings and tickers.
WITH RECURSIVE uses AS (
    SELECT cik, 'filing' AS kind, accession_no AS name FROM raw_submissions
    UNION
    SELECT cik, 'ticker', upper(ticker) FROM raw_submissions
),
spokes AS (
    SELECT cik, min(cik) OVER (PARTITION BY kind, name) AS partner FROM uses WHERE name <> ''
),
links AS (SELECT cik, partner FROM spokes UNION SELECT partner, cik FROM spokes),
labels(cik, label) AS (
    SELECT DISTINCT cik, cik FROM raw_submissions
    UNION
    SELECT partner, label FROM labels JOIN links USING (cik) WHERE label < partner
)
SELECT cik, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size
FROM labels
GROUP BY cik
