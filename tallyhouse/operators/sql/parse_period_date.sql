SELECT batch, adsh, tag, ddate,
       CASE WHEN ddate >= 10000000 THEN try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE END
           AS period_end
FROM facts
