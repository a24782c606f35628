WITH winners AS (
    FROM dollar_figures
    WHERE qtrs IN (0, 4) AND segments IS NULL AND sic IS NOT NULL AND form IN ('10-K', '10-K/A')
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) = 1
), amended AS (
    SELECT left(ddate::VARCHAR, 4) AS year, coalesce(listed_industry, 'Other') AS industry, metric,
           sum(value) AS amended_value
    FROM winners JOIN metrics USING (tag) LEFT JOIN codes USING (sic)
    GROUP BY ALL
)
SELECT year, industry, metric, value AS standard_value, amended_value
FROM totals FULL JOIN amended USING (year, industry, metric)
