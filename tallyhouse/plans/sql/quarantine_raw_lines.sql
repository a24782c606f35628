WITH findings AS (
    SELECT line_id, typed.ddate AS day,
           text.adsh IS NULL OR text.tag IS NULL OR text.ddate IS NULL AS lacks_key,
           list_count([text.ddate, text.qtrs, text.value])
               > list_count([typed.ddate, typed.qtrs, typed.value]) AS loses_number
    FROM raw_text AS text JOIN raw_facts AS typed USING (line_id)
    UNION ALL
    SELECT line_id, typed.filed,
           text.adsh IS NULL OR text.cik IS NULL OR text.filed IS NULL,
           list_count([text.cik, text.sic, text.filed, text.prevrpt])
               > list_count([typed.cik, typed.sic, typed.filed, typed.prevrpt])
    FROM raw_text AS text JOIN raw_filings AS typed USING (line_id)
)
SELECT line_id, file_path,
       CASE WHEN len(fields) IS DISTINCT FROM len(header) THEN 'field_count'
            WHEN lacks_key THEN 'missing_key'
            WHEN loses_number THEN 'bad_number'
            WHEN day < 10000000 OR try_strptime(day::VARCHAR, '%Y%m%d') IS NULL THEN 'bad_date'
       END AS reason,
       line_text
FROM raw_split JOIN findings USING (line_id)
WHERE reason IS NOT NULL
