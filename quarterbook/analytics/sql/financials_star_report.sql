-- The facts joined to both dimensions.
-- uses: fact_full_build, dim_company, dim_concept
SELECT
    fact.cik, fact.concept, period_end_date, company_name,
    dim_company.cik IS NOT NULL AS known_company,
    concept_label, unit, value, fp, form
FROM fact_full_build AS fact
LEFT JOIN dim_company ON dim_company.cik = fact.cik
LEFT JOIN dim_concept ON dim_concept.concept = fact.concept
