WITH earlier AS (
    SELECT * FROM classified JOIN metrics USING (tag) WHERE sic IS NOT NULL AND batch < '2023_Q1'
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) = 1
)
SELECT year, industry, metric, old_value, value AS new_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN value IS NULL THEN 'deleted'
            WHEN old_value <> value THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT year, industry, metric, sum(value) AS old_value FROM earlier GROUP BY ALL)
FULL JOIN totals USING (year, industry, metric)
