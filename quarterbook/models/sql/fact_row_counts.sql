-- All facts, and those from 2020 on.
-- uses: fact_full_build
SELECT count(*) AS total_rows, count(*) FILTER (year(period_end_date) >= 2020) AS recent_rows
FROM fact_full_build
