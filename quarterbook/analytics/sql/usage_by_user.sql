-- Queries and gigabytes per user in the week before 1 March 2025.
SELECT
    user_email,
    count(*) AS queries,
    round(sum(total_bytes_processed::decimal(20, 0)), -7)::double / 1e9 AS gb_scanned
FROM query_log
WHERE statement_type = 'SELECT' AND epoch(creation_time) >= epoch(TIMESTAMP '2025-02-22')
GROUP BY user_email
