-- The sum of four quarters that follow each other.
-- uses: quarterly_revenue
SELECT
    cik, period_end_date, revenue,
    CASE
        WHEN count(*) OVER last_four = 4
            AND period_end_date - min(period_end_date) OVER last_four BETWEEN 250 AND 300
        THEN sum(revenue) OVER last_four
    END AS ttm_revenue
FROM quarterly_revenue
WINDOW last_four AS (PARTITION BY cik ORDER BY period_end_date ROWS 3 PRECEDING)
