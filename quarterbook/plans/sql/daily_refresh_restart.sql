-- A refreshed fact table equals a full build from everything loaded.
-- uses: refreshed_facts AS raw_companyfacts, fact_full_build
SELECT * FROM fact_full_build
