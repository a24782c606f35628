SELECT own.cik, own.year, own.value AS repurchases,
       sum(past.value) FILTER (past.tag = own.tag) AS total_repurchases,
       sum(past.value) FILTER (past.tag = 'NetIncomeLoss') AS total_profits,
       CASE WHEN total_profits > 0 THEN total_repurchases / total_profits END AS payout
FROM yearly AS own JOIN yearly AS past ON past.cik = own.cik AND past.year <= own.year
WHERE own.tag = 'StockRepurchasedDuringPeriodValue'
GROUP BY own.cik, own.year, own.value
