-- Where each company's annual net margin, in basis points, stands among that year's companies.
-- uses: income_statement_wide
WITH years AS (
    SELECT
        year(period_end_date)::integer AS period_year,
        cik,
        arg_max(net_margin, period_end_date) AS net_margin
    FROM income_statement_wide
    WHERE annual AND net_margin IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    cume_dist() OVER (market ORDER BY floor(10000 * greatest(-1, least(1, net_margin))))
        AS percentile,
    count(*) OVER market AS n_companies
FROM years
WINDOW market AS (PARTITION BY period_year)
