-- The lines of properly named landed files; record is null unless a line is a JSON object.
SELECT
    path,
    substr(path, 5, 8) AS run_day,
    parse_filename(path, true) AS dataset,
    line,
    CASE WHEN json_type(try_cast(line AS json)) = 'OBJECT' THEN try_cast(line AS json) END AS record
FROM landed_lines
WHERE regexp_full_match(path, 'raw/\d{8}/(companyfacts|submissions)\.ndjson')
