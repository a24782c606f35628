SELECT cik, year, metric, industry, value, count(*) OVER peers AS n_peers,
       cume_dist() OVER (peers ORDER BY value) AS percentile
FROM coded_yearly JOIN metrics USING (tag)
WINDOW peers AS (PARTITION BY year, industry, metric)
