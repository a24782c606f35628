WITH original AS (
    SELECT cik, tag, ddate, value AS first_value FROM reported WHERE sic IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed, adsh DESC, value DESC) = 1
)
SELECT year, industry, metric, sum(value) AS value, sum(first_value) AS original_value,
       count(*) FILTER (value <> first_value) AS n_restated
FROM metric_figures JOIN original USING (cik, tag, ddate)
GROUP BY ALL
