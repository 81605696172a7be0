-- The watched tickers that the directory knows.
-- uses: ticker_cik_map
SELECT ticker, cik, count(DISTINCT list_id) AS n_lists
FROM (SELECT list_id, unnest(string_split(tickers, ',')) AS entry FROM watchlists)
JOIN ticker_cik_map ON ticker = upper(trim(entry, ' ' || chr(9) || chr(10) || chr(13)))
WHERE ticker <> ''
GROUP BY ticker, cik
