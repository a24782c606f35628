SELECT cik, min(batch)[:4]::INT AS start_year,
       CASE WHEN max(batch)[:4] < (SELECT max(batch)[:4] FROM filings) THEN max(batch)[:4]::INT
            ELSE year(current_date)::INT END AS end_year
FROM filings
GROUP BY cik
