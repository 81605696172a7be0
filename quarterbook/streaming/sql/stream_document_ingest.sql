-- Each different observation, once.
-- uses: flatten_companyfacts
SELECT DISTINCT cik, concept, unit, period_end_date, val, accn, fy, fp, form, filed
FROM flatten_companyfacts
