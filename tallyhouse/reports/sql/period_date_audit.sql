SELECT batch, adsh, ddate,
       CASE WHEN ddate < 10000000 OR try_strptime(ddate::VARCHAR, '%Y%m%d') IS NULL THEN 'invalid'
            WHEN ddate > filed THEN 'after_filing' END AS problem,
       cik, filed, count(*) AS n_facts
FROM facts LEFT JOIN distinct_filings USING (batch, adsh)
WHERE problem IS NOT NULL
GROUP BY ALL
