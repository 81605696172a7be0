-- The standard dollar figures of each company and period, side by side.
-- uses: fact_full_build
SELECT
    cik,
    period_end_date,
    count(*) FILTER (fp = 'FY') > 0 AS annual,
    coalesce(
        min(value) FILTER (concept = 'us-gaap:Revenues'),
        min(value) FILTER (concept = 'us-gaap:SalesRevenueNet')
    ) AS revenue,
    min(value) FILTER (concept = 'us-gaap:CostOfRevenue') AS cost_of_revenue,
    min(value) FILTER (concept = 'us-gaap:GrossProfit') AS gross_profit,
    min(value) FILTER (concept = 'us-gaap:NetIncomeLoss') AS net_income,
    min(value) FILTER (concept = 'us-gaap:EarningsPerShareDiluted') AS eps_diluted,
    CASE WHEN revenue > 0 THEN gross_profit / revenue END AS gross_margin,
    CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin
FROM fact_full_build
WHERE period_end_date IS NOT NULL AND value IS NOT NULL
    AND CASE upper(unit)
        WHEN 'USD/SHARES' THEN concept = 'us-gaap:EarningsPerShareDiluted'
        WHEN 'USD' THEN concept IN (
            'us-gaap:Revenues', 'us-gaap:SalesRevenueNet', 'us-gaap:CostOfRevenue',
            'us-gaap:GrossProfit', 'us-gaap:NetIncomeLoss'
        )
    END
GROUP BY cik, period_end_date
