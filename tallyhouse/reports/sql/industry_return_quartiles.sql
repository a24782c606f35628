SELECT year, industry, n AS n_companies, ratios[(n + 3) // 4] AS p25, ratios[(n + 1) // 2] AS p50,
       ratios[(3 * n + 3) // 4] AS p75
FROM (SELECT year, industry, count(*) AS n, list(ratio ORDER BY ratio) AS ratios
      FROM asset_returns GROUP BY ALL)
