SELECT adsh, year(moment)::INT AS year, quarter(moment)::INT AS quarter,
       year || '_Q' || quarter AS batch,
       'https://archives.example/statements/' || year || 'q' || quarter || '.zip' AS url
FROM (SELECT adsh, make_timestamp(epoch_us(accepted)) AS moment FROM filings)
