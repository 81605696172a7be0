-- The fact table from only what had been filed by each of three year ends.
-- uses: ranked_observations
SELECT as_of, cik, concept, period_end_date, unit, value, accn, filed
FROM ranked_observations
JOIN (VALUES (DATE '2021-12-31'), (DATE '2022-12-31'), (DATE '2023-12-31')) AS year_ends(as_of)
    ON filed <= as_of
QUALIFY place = min(place) OVER (PARTITION BY as_of, cik, concept, period_end_date) AND quarterly
