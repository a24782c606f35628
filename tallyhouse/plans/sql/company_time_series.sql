SELECT cik, tag, row_number() OVER (PARTITION BY cik, tag ORDER BY latest.ddate)::INT AS point_no,
       CASE WHEN ddate >= 10000000 THEN try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE END AS ddate,
       value
FROM latest
WHERE tag IN ('Assets', 'StockRepurchasedDuringPeriodValue')
