SELECT cik, tag, ddate, filed, count(DISTINCT adsh) AS n_filings, count(DISTINCT value) AS n_values,
       min(value) AS low_value, max(value) AS high_value
FROM (FROM reported QUALIFY filed = max(filed) OVER (PARTITION BY cik, tag, ddate))
GROUP BY ALL
HAVING n_values > 1
