-- How many dollar figures each run has of each concept.
-- uses: stg_companyfacts
SELECT run_date, concept, count(*) AS n_values
FROM stg_companyfacts
WHERE unit IN ('USD', 'usd') AND concept IS NOT NULL AND value IS NOT NULL
GROUP BY run_date, concept
