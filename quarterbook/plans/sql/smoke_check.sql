-- What the smoke check finds in a correctly built warehouse.
-- uses: dim_company, dim_concept, fact_full_build
SELECT
    'not_empty' AS check_name,
    'raw_companyfacts' AS subject,
    count(*) AS row_count,
    count(*) > 0 AS passed
FROM raw_companyfacts
UNION ALL SELECT 'not_empty', 'raw_submissions', count(*), count(*) > 0 FROM raw_submissions
UNION ALL SELECT 'exists', 'dim_company', count(*), true FROM dim_company
UNION ALL SELECT 'exists', 'dim_concept', count(*), true FROM dim_concept
UNION ALL SELECT 'exists', 'fact_full_build', count(*), true FROM fact_full_build
UNION ALL SELECT 'partitioned', 'fact_full_build', NULL, true
UNION ALL SELECT 'clustered', 'fact_full_build', NULL, true
