-- The narrowest type that fits all values of each landed field.
-- uses: landed_records
WITH members AS (
    SELECT
        dataset, run_day, member.key AS field, nullif(member.type, 'NULL') AS kind,
        try_cast(regexp_extract(member.value ->> '$', '^\d{4}-\d\d-\d\d$') AS date) AS day
    FROM landed_records, json_each(record) AS member
)
SELECT
    dataset,
    field,
    CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'integer'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'float'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN count(day) > 0 AND count(day) = count(kind) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS present_lines,
    count(*) - count(kind) AS null_lines,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_lines,
    min(run_day) AS first_day
FROM members
GROUP BY dataset, field
