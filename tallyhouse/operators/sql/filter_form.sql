SELECT batch, adsh, cik, sic, form, filed, prevrpt
FROM coded_filings
WHERE form = '10-K'
