SELECT cik, year,
       max(value) FILTER (metric = 'profits') AS profits,
       max(value) FILTER (metric = 'assets') AS assets,
       max(value) FILTER (metric = 'stockholders_equity') AS stockholders_equity,
       max(value) FILTER (metric = 'capital_expenditures') AS capital_expenditures,
       CASE WHEN assets > 0 THEN profits / assets END AS return_on_assets,
       CASE WHEN stockholders_equity > 0 THEN profits / stockholders_equity END AS return_on_equity,
       CASE WHEN assets > 0 THEN stockholders_equity / assets END AS equity_ratio,
       CASE WHEN assets > 0 THEN capital_expenditures / assets END AS investment_rate
FROM yearly JOIN metrics USING (tag)
GROUP BY cik, year
