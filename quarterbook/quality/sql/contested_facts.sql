-- The facts with a rival of the same kind of unit and filing day but another value.
-- uses: ranked_observations
SELECT
    cik, concept, period_end_date, unit, filed, value,
    min(value) OVER equals AS lowest_value,
    max(value) OVER equals AS highest_value
FROM ranked_observations
WINDOW equals AS (PARTITION BY cik, concept, period_end_date, tier, filed)
QUALIFY place = 1 AND quarterly AND lowest_value < highest_value
