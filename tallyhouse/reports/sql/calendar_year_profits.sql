WITH periods AS (
    SELECT industry, value, try_strptime(ddate::VARCHAR, '%Y%m%d') AS period_end,
           range(period_end, period_end - INTERVAL 1 YEAR, -INTERVAL 1 DAY) AS days
    FROM coded_latest
    WHERE tag = 'NetIncomeLoss' AND ddate >= 10000000
), daily AS (
    SELECT year(unnest(days))::INT AS year, industry, value, len(days) AS n_days FROM periods
)
SELECT year, industry, sum(amount / n_days) AS profit
FROM (SELECT year, industry, n_days, sum(value) AS amount FROM daily GROUP BY ALL)
GROUP BY ALL
