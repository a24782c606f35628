SELECT DISTINCT cik, sic AS code, coalesce(listed_industry, 'Other') AS industry
FROM coded_filings LEFT JOIN codes USING (sic)
