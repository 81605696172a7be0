-- The preferred observation per company, concept and period.
-- uses: ranked_observations
SELECT cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form
FROM ranked_observations
WHERE place = 1
