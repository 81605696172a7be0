-- The failures of each model test.
-- uses: facts_normalized, dim_company, orphan_facts
WITH results(model, column_name, test, failures) AS (
    SELECT 'stg_companyfacts', 'period_end_date', 'not_null', count(*) - count(period_end_date)
    FROM stg_companyfacts
    UNION ALL
    SELECT 'stg_companyfacts', 'concept', 'not_null', count(*) - count(concept)
    FROM stg_companyfacts
    UNION ALL
    SELECT 'stg_submissions', 'accession_no', 'not_null', count(*) - count(accession_no)
    FROM stg_submissions
    UNION ALL
    SELECT 'facts_normalized', 'period_end_date', 'not_null', count(*) - count(period_end_date)
    FROM facts_normalized
    UNION ALL
    SELECT 'dim_company', 'cik', 'not_null', count(*) - count(cik)
    FROM dim_company
    UNION ALL
    SELECT 'dim_company', 'cik', 'unique', count(cik)
    FROM (SELECT cik FROM dim_company GROUP BY cik HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_full_build', 'period_end_date', 'not_null', count(*) - count(period_end_date)
    FROM fact_full_build
    UNION ALL
    SELECT 'fact_full_build', 'cik', 'relationships', count(cik)
    FROM orphan_facts
)
SELECT *, failures = 0 AS passed FROM results
