SELECT * FROM reported
UNION ALL
SELECT batch, adsh, tag, ddate, value, cik, sic, filed FROM raw_reported
