-- One version for each latest filing day that a snapshot saw, as the first such snapshot saw it.
-- uses: stg_submissions
WITH seen AS (
    SELECT DISTINCT ON (taken_on, cik) taken_on, cik, filed, company_name
    FROM stg_submissions
    JOIN (SELECT DISTINCT run_date AS taken_on FROM raw_submissions) ON run_date <= taken_on
    WHERE filed IS NOT NULL
    ORDER BY filed DESC, run_date DESC, company_name
),
opened AS (SELECT DISTINCT ON (cik, filed) * FROM seen ORDER BY taken_on)
SELECT
    cik,
    filed AS valid_from,
    lead(filed) OVER (PARTITION BY cik ORDER BY filed) AS valid_to,
    company_name,
    cik || '@' || filed AS version_id
FROM opened
