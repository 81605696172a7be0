-- The fact table that a full build would have given after each run.
-- uses: ranked_observations
SELECT cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form, built_on
FROM ranked_observations
JOIN (SELECT DISTINCT run_date AS built_on FROM raw_companyfacts) ON run_date <= built_on
QUALIFY place = min(place) OVER (PARTITION BY built_on, cik, concept, period_end_date) AND quarterly
