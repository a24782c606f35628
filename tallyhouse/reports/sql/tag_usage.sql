SELECT year, tag, n_companies, n_companies / n_all AS share,
       rank() OVER (PARTITION BY year ORDER BY n_companies DESC)::INT AS usage_rank
FROM (SELECT year, tag, count(DISTINCT cik) AS n_companies FROM classified GROUP BY ALL)
JOIN (SELECT year, count(DISTINCT cik) AS n_all FROM classified GROUP BY ALL) USING (year)
