-- Totals and medians of annual dollar figures per concept and year, and over all years.
-- uses: fact_full_build
SELECT
    concept,
    year(period_end_date)::integer AS period_year,
    count(*) AS n_facts,
    count(DISTINCT cik) AS n_companies,
    sum(value) AS total_value,
    median(value) AS median_value
FROM fact_full_build
WHERE fp = 'FY' AND unit IN ('USD', 'usd')
    AND concept IS NOT NULL AND period_end_date IS NOT NULL AND value IS NOT NULL
GROUP BY concept, ROLLUP (period_year)
