SELECT cik, tag, ddate, filed, adsh, value, sic
FROM latest
SEMI JOIN (SELECT cik, tag FROM reported GROUP BY cik, tag, ddate HAVING count(DISTINCT value) > 1)
    USING (cik, tag)
