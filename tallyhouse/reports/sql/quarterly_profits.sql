WITH winners AS (
    SELECT cik, qtrs, value, date_trunc('month', try_strptime(ddate::VARCHAR, '%Y%m%d')) AS month
    FROM dollar_figures
    WHERE tag = 'NetIncomeLoss' AND segments IS NULL AND form IN ('10-K', '10-Q') AND prevrpt = 0
      AND ddate >= 10000000 AND month IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, month, qtrs ORDER BY filed DESC, adsh DESC, value DESC) = 1
), profits AS (
    FROM (SELECT cik, month, value AS profit, false AS derived FROM winners WHERE qtrs = 1
          UNION ALL
          SELECT whole.cik, whole.month, whole.value - part.value, true
          FROM winners AS whole
          JOIN winners AS part
              ON part.cik = whole.cik AND part.month = whole.month - INTERVAL 3 MONTH
          WHERE whole.qtrs = 4 AND part.qtrs = 3)
    QUALIFY row_number() OVER (PARTITION BY cik, month ORDER BY derived) = 1
)
SELECT own.cik, strftime(own.month, '%Y%m')::INT AS period_month,
       own.profit::DECIMAL(38, 4) AS profit, own.derived,
       CASE WHEN count(*) = 4 THEN sum(past.profit) END AS trailing_profit
FROM profits AS own
JOIN profits AS past
    ON past.cik = own.cik AND date_diff('month', past.month, own.month) IN (0, 3, 6, 9)
GROUP BY ALL
