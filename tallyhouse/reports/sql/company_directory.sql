WITH companies AS (
    SELECT cik, first(name ORDER BY filed DESC, adsh DESC) AS name,
           first(sic ORDER BY filed DESC, adsh DESC) FILTER (sic IS NOT NULL) AS sic,
           min(filed) AS first_filed, max(filed) AS last_filed, count(*) AS n_filings,
           count(*) FILTER (form = '10-K' AND prevrpt = 0) AS n_annual_reports
    FROM listings
    GROUP BY cik
)
SELECT cik, name, sic, coalesce(listed_industry, 'Other') AS industry,
       first_filed, last_filed, n_filings, n_annual_reports
FROM companies LEFT JOIN codes USING (sic)
