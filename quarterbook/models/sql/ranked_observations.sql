-- Every staged fact with its place among the rivals for its company, concept and period.
-- uses: stg_companyfacts
SELECT
    *,
    coalesce(fp IN ('Q1', 'Q2', 'Q3', 'Q4') OR form IN ('10-Q', '10-K'), false) AS quarterly,
    CASE WHEN unit IN ('USD', 'usd') THEN 1 WHEN contains(unit, 'USD') THEN 2 ELSE 3 END AS tier,
    row_number() OVER (
        PARTITION BY cik, concept, period_end_date
        ORDER BY tier, filed DESC, accn, value, unit, ticker, fy, fp, form, run_date
    ) AS place
FROM stg_companyfacts
