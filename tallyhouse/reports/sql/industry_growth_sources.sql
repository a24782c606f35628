WITH amounts AS (
    SELECT year::INT AS year, industry, metric, cik, sum(value) AS amount
    FROM metric_figures GROUP BY ALL
)
SELECT year, industry, metric, coalesce(sum(amount - earlier), 0) AS continuing,
       coalesce(sum(amount) FILTER (earlier IS NULL), 0) AS entered,
       coalesce(sum(earlier) FILTER (amount IS NULL), 0) AS exited,
       coalesce(sum(amount), 0) - coalesce(sum(earlier), 0) AS net_change
FROM amounts
FULL JOIN (SELECT year + 1 AS year, industry, metric, cik, amount AS earlier FROM amounts)
    USING (year, industry, metric, cik)
GROUP BY ALL
