SELECT year, metric, ['code', 'industry', NULL, 'all'][grouping(industry, sic) + 1] AS level,
       industry, sic, sum(value) AS value, count(DISTINCT cik) AS n_companies
FROM metric_figures
GROUP BY year, metric, ROLLUP (industry, sic)
