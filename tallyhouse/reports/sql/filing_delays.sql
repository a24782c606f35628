WITH dated AS (
    SELECT sic, try_strptime(period::VARCHAR, '%Y%m%d')::DATE AS period_end,
           try_strptime(filed::VARCHAR, '%Y%m%d')::DATE - period_end AS days
    FROM listings
    WHERE form = '10-K' AND period >= 10000000 AND filed >= 10000000
), sorted AS (
    SELECT year(period_end)::INT AS year, coalesce(listed_industry, 'Other') AS industry,
           count(*) AS n_filings, list(days::INT ORDER BY days) AS days
    FROM dated LEFT JOIN codes USING (sic)
    WHERE days IS NOT NULL
    GROUP BY ALL
)
SELECT year, industry, n_filings, days[(n_filings + 1) // 2] AS median_days,
       days[(9 * n_filings + 9) // 10] AS p90_days, days[-1] AS max_days
FROM sorted
