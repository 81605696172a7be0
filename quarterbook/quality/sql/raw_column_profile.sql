-- The missing cells of each raw column per run, against the run before.
WITH cells AS (
    SELECT 'raw_companyfacts' AS source_table, *
    FROM raw_companyfacts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
    UNION ALL
    SELECT 'raw_submissions', *
    FROM raw_submissions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
),
counts AS (
    SELECT
        source_table, column_name, run_date,
        count(*) AS n_rows,
        count(*) - count(cell) AS null_cells,
        count(*) FILTER (cell = '') AS empty_cells,
        (null_cells + empty_cells) / n_rows AS missing_share
    FROM cells
    GROUP BY source_table, column_name, run_date
)
SELECT *, missing_share - lag(missing_share) OVER runs AS change
FROM counts
WINDOW runs AS (PARTITION BY source_table, column_name ORDER BY run_date)
