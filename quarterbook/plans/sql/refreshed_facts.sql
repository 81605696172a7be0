-- The raw facts together with all landed fact lines.
-- uses: stream_raw_load
SELECT * FROM raw_companyfacts
UNION ALL
SELECT * EXCLUDE (run_day), try_strptime(run_day, '%Y%m%d')::date FROM stream_raw_load
