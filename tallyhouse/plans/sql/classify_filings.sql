SELECT batch, adsh, cik, sic, coalesce(listed_industry, 'Other') AS industry
FROM coded_filings LEFT JOIN codes USING (sic)
