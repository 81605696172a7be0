-- What a full build of the facts and dimensions would say of each company after each run.
-- uses: ranked_observations, stg_submissions, dim_concept
WITH runs AS (
    SELECT run_date AS published_on FROM raw_companyfacts UNION SELECT run_date FROM raw_submissions
),
facts AS (
    SELECT published_on, cik, concept, period_end_date, value,
        concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet') AS is_revenue
    FROM ranked_observations
    JOIN runs ON run_date <= published_on
    QUALIFY quarterly
        AND place = min(place) OVER (PARTITION BY published_on, cik, concept, period_end_date)
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY published_on, cik, is_revenue ORDER BY period_end_date DESC, concept DESC
    ) AS from_last
    FROM facts
),
companies AS (
    SELECT published_on, cik,
        first(company_name ORDER BY filed DESC, run_date DESC, company_name) AS company_name
    FROM stg_submissions
    JOIN runs ON run_date <= published_on
    WHERE company_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    fact.published_on AS run_date, fact.cik, company_name,
    count(*) AS total_rows,
    count(*) FILTER (period_end_date >= '2020-01-01') AS recent_rows,
    count(*) FILTER (period_end_date IS NULL OR concept IS NULL) AS invalid_rows,
    count(DISTINCT concept_label) AS n_labels,
    sum(value) FILTER (is_revenue AND from_last <= 4) AS ttm_revenue
FROM numbered AS fact
LEFT JOIN dim_concept USING (concept)
LEFT JOIN companies
    ON fact.published_on = companies.published_on AND fact.cik IS NOT DISTINCT FROM companies.cik
GROUP BY ALL
