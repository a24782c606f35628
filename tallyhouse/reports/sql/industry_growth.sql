WITH dated AS (SELECT year::INT AS year, industry, metric, value FROM totals)
SELECT year, industry, metric, value, previous_value,
       (value - previous_value) / nullif(abs(previous_value), 0) AS growth,
       (value + previous_value + older_value) / 3 AS average_3y
FROM dated
LEFT JOIN (SELECT year + 1 AS year, industry, metric, value AS previous_value FROM dated)
    USING (year, industry, metric)
LEFT JOIN (SELECT year + 2 AS year, industry, metric, value AS older_value FROM dated)
    USING (year, industry, metric)
