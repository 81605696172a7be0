-- The figure of the latest plausible period per company and concept.
-- uses: fact_full_build
SELECT DISTINCT ON (cik, concept) cik, concept, period_end_date, unit, value, fp, filed
FROM fact_full_build
WHERE concept IS NOT NULL AND value IS NOT NULL AND period_end_date <= filed
ORDER BY period_end_date DESC
