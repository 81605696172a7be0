-- The last entry of each ticker in the directory.
WITH entries AS (
    SELECT
        fetch_id,
        entry.id AS place,
        upper(entry.value ->> 'ticker') AS ticker,
        entry.value ->> 'cik_str' AS number
    FROM ticker_directory, json_each(try_cast(body AS json)) AS entry
    WHERE json_type(try_cast(body AS json)) = 'OBJECT' AND entry.type = 'OBJECT'
)
SELECT DISTINCT ON (ticker) ticker, repeat('0', 10 - length(number)) || number AS cik
FROM entries
WHERE ticker IS NOT NULL AND number IS NOT NULL
ORDER BY fetch_id DESC, place DESC
