SELECT cik, tag, ddate, value, filed, adsh, first_filed
FROM latest
JOIN (SELECT cik, tag, ddate, min(filed) AS first_filed FROM reported GROUP BY ALL)
    USING (cik, tag, ddate)
