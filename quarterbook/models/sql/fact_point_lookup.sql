-- One company's revenues from 2020 on.
-- uses: fact_full_build
SELECT cik, concept, period_end_date, value
FROM fact_full_build
WHERE cik = '0009000001' AND concept = 'us-gaap:Revenues' AND year(period_end_date) >= 2020
