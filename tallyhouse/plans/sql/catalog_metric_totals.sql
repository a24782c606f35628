SELECT year, industry, sum(value) AS value, metric, count(DISTINCT cik) AS n_companies
FROM coded_latest JOIN metric_catalog USING (tag)
GROUP BY ALL
