SELECT row_number() OVER (ORDER BY year, industry)::INT AS row_no,
       year, industry, sum(value) AS value, 'profit' AS metric
FROM latest
WHERE tag = 'NetIncomeLoss'
GROUP BY year, industry
QUALIFY row_no <= 20
