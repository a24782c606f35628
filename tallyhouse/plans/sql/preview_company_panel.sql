SELECT row_number() OVER (ORDER BY cik, tag, ddate)::INT AS row_no, tag, industry, cik, year, value
FROM latest
QUALIFY row_no <= 20
