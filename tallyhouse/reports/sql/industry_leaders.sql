SELECT year, industry, metric, (row_number() OVER (peers ORDER BY value DESC, cik))::INT AS place,
       cik, value,
       CASE WHEN sum(value) OVER peers > 0 THEN value / sum(value) OVER peers END AS share
FROM (SELECT year, industry, metric, cik, sum(value) AS value FROM metric_figures GROUP BY ALL)
WINDOW peers AS (PARTITION BY year, industry, metric)
QUALIFY place <= 10
