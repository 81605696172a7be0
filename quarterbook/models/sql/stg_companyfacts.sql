-- Raw facts with their types. A malformed value becomes null.
SELECT
    cik,
    upper(ticker) AS ticker,
    concept,
    unit,
    try_cast(regexp_extract(period_end_date, '^\d{4}-\d\d?-\d\d?$') AS date) AS period_end_date,
    CASE
        WHEN regexp_full_match(val, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(val AS double))
        THEN try_cast(val AS double)
    END AS value,
    accn,
    try_cast(regexp_extract(fy, '^\d{1,9}$') AS integer) AS fy,
    fp,
    form,
    try_cast(regexp_extract(filed, '^\d{4}-\d\d?-\d\d?$') AS date) AS filed,
    run_date
FROM raw_companyfacts
