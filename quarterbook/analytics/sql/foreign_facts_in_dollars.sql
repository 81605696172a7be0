-- The facts in other currencies at the rate of their year, or else of the latest year before.
-- uses: fact_full_build, implied_exchange_rates
WITH amounts AS (
    SELECT *, regexp_extract(upper(unit), '^([A-Z]{3})(/SHARES)?$', 1) AS code FROM fact_full_build
)
SELECT DISTINCT ON (cik, concept, period_end_date)
    cik, concept, period_end_date, unit, value,
    period_year AS rate_year,
    value * dollars_per_unit AS dollar_value
FROM amounts
LEFT JOIN implied_exchange_rates ON currency = code AND period_year <= year(period_end_date)
WHERE code NOT IN ('', 'USD')
ORDER BY period_year DESC
