-- Each fact with the fiscal year and quarter of its own period.
-- uses: fact_full_build, stg_submissions
WITH year_ends AS (
    SELECT cik, month(report_period - 10)::integer AS year_end_month
    FROM stg_submissions
    WHERE form = '10-K' AND report_period IS NOT NULL
    GROUP BY cik, year_end_month
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cik ORDER BY count(DISTINCT report_period) DESC, max(report_period) DESC
    )
),
shifted AS (
    SELECT *, period_end_date - 10 + to_months(12 - year_end_month) AS as_if_calendar
    FROM fact_full_build
    LEFT JOIN year_ends USING (cik)
)
SELECT
    cik, concept, period_end_date, unit, value, year_end_month,
    year(as_if_calendar)::integer AS fiscal_year,
    quarter(as_if_calendar)::integer AS fiscal_quarter
FROM shifted
