WITH dated AS (
    SELECT cik, tag, try_strptime(ddate::VARCHAR, '%Y%m%d')::DATE AS ddate, value
    FROM latest
    WHERE latest.ddate >= 10000000
)
SELECT *, (ddate - lag(ddate) OVER series)::INT AS days_between,
       (value - lag(value) OVER series)::DECIMAL(38, 4) AS difference,
       difference::DOUBLE / nullif(abs(lag(value) OVER series), 0)::DOUBLE AS growth
FROM dated
WHERE ddate IS NOT NULL
WINDOW series AS (PARTITION BY cik, tag ORDER BY ddate)
