WITH original AS (
    SELECT cik, tag, ddate, industry AS from_industry FROM classified WHERE sic IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed, adsh DESC, value DESC, sic DESC) = 1
)
SELECT year, industry, metric, from_industry, sum(value) AS value, count(*) AS n_figures
FROM metric_figures JOIN original USING (cik, tag, ddate)
WHERE industry <> from_industry
GROUP BY ALL
