SELECT year, industry, metric, count(DISTINCT cik) AS n_companies,
       count(DISTINCT cik) FILTER (coded_latest.tag = metrics.tag) AS n_reporting,
       n_reporting / n_companies AS coverage
FROM coded_latest, metrics
GROUP BY year, industry, metric
