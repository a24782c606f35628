SELECT DISTINCT batch, adsh, tag, ddate, value, cik, filed, sic
FROM reported JOIN metrics USING (tag)
