SELECT batch, adsh, cik, sic, filed
FROM coded_filings
WHERE form = '10-K' AND prevrpt = 0 AND sic IS NOT NULL
