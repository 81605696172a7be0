-- The fields of each valid landed fact line, as text.
-- uses: landed_records
SELECT
    run_day,
    record ->> 'cik' AS cik,
    record ->> 'ticker' AS ticker,
    record ->> 'concept' AS concept,
    record ->> 'unit' AS unit,
    record ->> 'period_end_date' AS period_end_date,
    record ->> 'val' AS val,
    record ->> 'accn' AS accn,
    record ->> 'fy' AS fy,
    record ->> 'fp' AS fp,
    record ->> 'form' AS form,
    record ->> 'filed' AS filed
FROM landed_records
WHERE dataset = 'companyfacts' AND record IS NOT NULL
