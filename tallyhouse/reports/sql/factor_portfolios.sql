WITH known AS (
    SELECT cik, tag, age, value, left(ddate::VARCHAR, 4)::INT + age AS formation_year
    FROM reported, (VALUES (1), (2)) AS ages(age)
    WHERE filed <= formation_year * 10000 + 630
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, age, formation_year
        ORDER BY ddate DESC, filed DESC, adsh DESC, value DESC) = 1
),
figures AS (
    SELECT formation_year, cik,
           max(value * 10000) FILTER (tag = 'NetIncomeLoss' AND age = 1)::DOUBLE AS profit,
           max(value * 10000) FILTER (tag = 'StockholdersEquity' AND age = 1)::DOUBLE AS equity,
           max(value * 10000) FILTER (tag = 'Assets' AND age = 1)::DOUBLE AS assets,
           max(value * 10000) FILTER (tag = 'Assets' AND age = 2)::DOUBLE AS earlier_assets
    FROM known GROUP BY ALL
),
ratios AS (
    SELECT formation_year, cik, profit / equity AS profitability,
           (assets - earlier_assets) / earlier_assets AS asset_growth
    FROM figures WHERE profit IS NOT NULL AND equity > 0 AND assets > 0 AND earlier_assets > 0
)
SELECT *,
       (1 + 5 * (rank() OVER (PARTITION BY formation_year ORDER BY profitability) - 1)
            // count(*) OVER (PARTITION BY formation_year))::INT AS profitability_quintile,
       (1 + 5 * (rank() OVER (PARTITION BY formation_year ORDER BY asset_growth) - 1)
            // count(*) OVER (PARTITION BY formation_year))::INT AS growth_quintile
FROM ratios
