SELECT cik, tag,
       CASE WHEN ddate >= 10000000 THEN try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE END AS ddate,
       value
FROM latest
ORDER BY cik, tag, latest.ddate
