-- The non-empty raw texts that staging turns into null.
WITH cells AS (
    SELECT 'raw_companyfacts' AS source_table, column_name, raw_text, cik, run_date
    FROM raw_companyfacts UNPIVOT (raw_text FOR column_name IN (period_end_date, val, fy, filed))
    UNION ALL
    SELECT 'raw_submissions', column_name, raw_text, cik, run_date
    FROM raw_submissions UNPIVOT (raw_text FOR column_name IN (filed, report_period))
)
SELECT
    source_table, column_name, raw_text,
    count(*) AS n_rows,
    count(DISTINCT cik) AS n_companies,
    min(run_date) AS first_run
FROM cells
WHERE raw_text <> ''
    AND CASE column_name
        WHEN 'val' THEN regexp_full_match(raw_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(raw_text AS double))
        WHEN 'fy' THEN regexp_full_match(raw_text, '\d{1,9}')
        ELSE try_cast(regexp_extract(raw_text, '^\d{4}-\d\d?-\d\d?$') AS date) IS NOT NULL
    END IS NOT TRUE
GROUP BY source_table, column_name, raw_text
