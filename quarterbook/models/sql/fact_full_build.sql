-- The quarterly fact table.
-- uses: fact_upsert
SELECT * EXCLUDE (loaded_on) FROM fact_upsert
