-- The preferred observations that are quarterly, with the first run that delivered each.
-- uses: ranked_observations
SELECT
    cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form,
    run_date AS loaded_on
FROM ranked_observations
WHERE place = 1 AND quarterly
