WITH earlier AS (
    SELECT cik, tag, ddate, max((filed, adsh, value)) AS winner
    FROM reported WHERE batch < '2023_Q1' GROUP BY ALL
)
SELECT cik, tag, ddate, value, filed, adsh,
       CASE WHEN winner IS NULL THEN 'inserted'
            WHEN winner = (filed, adsh, value) THEN 'kept' ELSE 'updated' END AS action
FROM latest LEFT JOIN earlier USING (cik, tag, ddate)
