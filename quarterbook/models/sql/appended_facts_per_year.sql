-- The rows and companies per year of the append-only fact table, which compaction must keep.
-- uses: fact_incremental_append
SELECT
    year(period_end_date)::integer AS period_year,
    count(*) AS n_rows,
    count(DISTINCT cik) AS n_companies
FROM fact_incremental_append
GROUP BY period_year
