-- Each concept with its display label.
SELECT concept, coalesce(standard.label, concept) AS concept_label
FROM (SELECT DISTINCT concept FROM raw_companyfacts)
LEFT JOIN (
    -- The standard concepts and their labels.
    VALUES
        ('us-gaap:Revenues', 'Revenue'),
        ('us-gaap:SalesRevenueNet', 'Revenue'),
        ('us-gaap:CostOfRevenue', 'Cost of Revenue'),
        ('us-gaap:GrossProfit', 'Gross Profit'),
        ('us-gaap:NetIncomeLoss', 'Net Income'),
        ('us-gaap:EarningsPerShareDiluted', 'EPS (Diluted)')
) AS standard(concept, label) USING (concept)
