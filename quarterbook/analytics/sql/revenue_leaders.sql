-- Each year's ten largest companies by annual revenue.
-- uses: income_statement_wide
WITH years AS (
    SELECT year(period_end_date) AS calendar_year, cik, arg_max(revenue, period_end_date) AS revenue
    FROM income_statement_wide
    WHERE annual AND revenue > 0
    GROUP BY ALL
)
SELECT
    calendar_year::integer AS period_year,
    (row_number() OVER (market ORDER BY revenue DESC, cik))::integer AS position,
    cik,
    revenue,
    revenue / sum(revenue) OVER market AS share
FROM years
WINDOW market AS (PARTITION BY calendar_year)
QUALIFY position <= 10
