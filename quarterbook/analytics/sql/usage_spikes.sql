-- The days on which a user scanned at least a gigabyte, and more than in the whole week before.
WITH days AS (
    SELECT
        user_email,
        DATE '1970-01-01' + floor(epoch_us(creation_time) / 86400000000)::integer AS day,
        count(*) AS queries,
        sum(total_bytes_processed)::bigint AS bytes_scanned
    FROM query_log
    WHERE statement_type = 'SELECT'
    GROUP BY ALL
)
SELECT *, coalesce(sum(bytes_scanned) OVER week_before, 0)::bigint AS week_before_bytes
FROM days
WINDOW week_before AS (
    PARTITION BY user_email ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY bytes_scanned >= 1000000000
    AND bytes_scanned > week_before_bytes
    AND day - min(day) OVER (PARTITION BY user_email) >= 7
