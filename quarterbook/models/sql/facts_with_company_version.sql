-- Each fact with the company version that was valid on its filing day.
-- uses: fact_full_build, company_snapshot
SELECT fact.cik, concept, period_end_date, value, filed, company_name, valid_from
FROM fact_full_build AS fact
LEFT JOIN company_snapshot AS company
    ON company.cik = fact.cik AND filed >= valid_from AND filed < coalesce(valid_to, 'infinity')
