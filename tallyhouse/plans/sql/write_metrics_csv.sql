SELECT * FROM totals
UNION ALL
SELECT year, industry, sum(value), 'liabilities'
FROM coded_latest
WHERE tag = 'Liabilities'
GROUP BY year, industry
