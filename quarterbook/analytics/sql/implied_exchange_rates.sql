-- The median ratio of figures that one filing gives in dollars and in another currency.
-- uses: stg_companyfacts
WITH sizes AS (
    SELECT cik, concept, period_end_date, accn, upper(unit) AS currency, max(abs(value)) AS size
    FROM stg_companyfacts
    WHERE regexp_full_match(upper(unit), '[A-Z]{3}') AND value <> 0
    GROUP BY ALL
)
SELECT
    other.currency,
    year(period_end_date)::integer AS period_year,
    median(dollars.size / other.size) AS dollars_per_unit,
    count(*) AS n_figures
FROM sizes AS dollars
JOIN sizes AS other USING (cik, concept, period_end_date, accn)
WHERE dollars.currency = 'USD' AND other.currency <> 'USD'
GROUP BY ALL
