-- The loaded, rejected and blank lines of each landed file.
-- uses: landed_records
SELECT
    path,
    'raw_' || dataset AS target,
    count(record) AS loaded_rows,
    count(*) FILTER (record IS NULL AND NOT regexp_full_match(line, '[ \t]*')) AS rejected_lines,
    count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS blank_lines,
    count(DISTINCT record ->> 'cik') AS companies
FROM landed_records
GROUP BY path, dataset
