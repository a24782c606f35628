WITH years AS (
    SELECT cik, unnest(generate_series(min(batch)[:4]::INT, max(batch)[:4]::INT))::INT AS year
    FROM filings GROUP BY cik
)
SELECT *, year || '_Q' || quarter AS batch
FROM (SELECT cik, year, unnest([1, 2, 3, 4]) AS quarter FROM years)
