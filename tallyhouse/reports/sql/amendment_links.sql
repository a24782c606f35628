SELECT a.adsh, a.cik, a.form, a.filed, o.adsh AS original_adsh, o.filed AS original_filed,
       o.prevrpt <> 0 AS original_flagged
FROM listings AS a
LEFT JOIN listings AS o
    ON o.cik = a.cik AND o.period = a.period AND o.form || '/A' = a.form AND o.filed <= a.filed
WHERE a.form LIKE '%/A'
QUALIFY row_number() OVER (PARTITION BY a.adsh ORDER BY o.filed DESC, o.adsh DESC) = 1
