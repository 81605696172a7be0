-- How each model fares. Behind a staging model that passed, only the relationship can fail.
-- uses: ranked_observations, stg_submissions
WITH modes(mode) AS (VALUES ('as_is'), ('screened')),
facts AS (
    SELECT * FROM modes
    JOIN ranked_observations
        ON mode = 'as_is' OR (period_end_date IS NOT NULL AND concept IS NOT NULL)
),
filings AS (
    SELECT * FROM modes JOIN stg_submissions ON mode = 'as_is' OR accession_no IS NOT NULL
),
fact_counts AS (
    SELECT
        mode,
        count(cik) AS staged,
        (count(period_end_date) < count(cik))::integer + (count(concept) < count(cik))::integer
            AS fact_faults,
        count(*) FILTER (place = 1) AS normalized,
        count(DISTINCT concept) AS concepts,
        count(*) FILTER (place = 1 AND quarterly) AS kept,
        count(*) FILTER (place = 1 AND quarterly AND known IS NULL) AS orphans
    FROM modes
    LEFT JOIN facts USING (mode)
    LEFT JOIN (SELECT DISTINCT mode, cik, true AS known FROM filings) USING (mode, cik)
    GROUP BY mode
),
filing_counts AS (
    SELECT
        mode,
        count(cik) AS listed,
        (count(accession_no) < count(cik))::integer AS filing_faults,
        count(DISTINCT cik) AS companies,
        count(DISTINCT cik) FILTER (filed IS NOT NULL) AS versions
    FROM modes
    LEFT JOIN filings USING (mode)
    GROUP BY mode
)
SELECT
    mode,
    model,
    CASE WHEN upstream > 0 THEN 'skipped' WHEN own > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(upstream = 0, n_rows, NULL) AS row_count,
    if(upstream = 0, own, NULL) AS failed_tests
FROM fact_counts
JOIN filing_counts USING (mode),
LATERAL (
    VALUES
        ('stg_companyfacts', staged, 0, fact_faults),
        ('facts_normalized', normalized, fact_faults, 0),
        ('dim_concept', concepts, fact_faults, 0),
        ('fact_full_build', kept, fact_faults, (filing_faults = 0 AND orphans > 0)::integer),
        ('stg_submissions', listed, 0, filing_faults),
        ('dim_company', companies, filing_faults, 0),
        ('company_snapshot', versions, filing_faults, 0)
) AS models(model, n_rows, upstream, own)
