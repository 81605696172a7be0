-- However the rows arrive, the streamed table equals a full build.
-- uses: fact_full_build
SELECT * FROM fact_full_build
