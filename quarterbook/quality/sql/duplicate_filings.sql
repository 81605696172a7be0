-- The accession numbers that stand in several rows of one run.
SELECT
    run_date,
    accession_no,
    count(*) AS n_rows,
    count(DISTINCT cik) AS n_companies,
    count(DISTINCT upper(ticker)) AS n_tickers,
    CASE WHEN n_companies > 1 THEN 'joint' WHEN n_tickers > 1 THEN 'tickers' ELSE 'repeat' END
        AS cause
FROM raw_submissions
WHERE accession_no IS NOT NULL
GROUP BY run_date, accession_no
HAVING n_rows > 1
