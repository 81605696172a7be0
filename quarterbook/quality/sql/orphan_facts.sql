-- The facts of companies without any submission.
-- uses: fact_full_build
SELECT cik, concept, period_end_date, ticker, value, accn
FROM fact_full_build
ANTI JOIN raw_submissions USING (cik)
