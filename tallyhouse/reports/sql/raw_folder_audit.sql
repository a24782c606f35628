WITH listed AS (
    SELECT file_path, header_line, file_path[9:] AS name,
           CASE WHEN regexp_full_match(file_path, '\d{4}_Q[1-4]/(num|sub)\.txt')
                THEN file_path[:7] END AS batch,
           (SELECT count(*) FROM raw_lines
            WHERE file_path = raw_files.file_path AND regexp_matches(line_text, '\S')) AS n_lines
    FROM raw_files
)
SELECT file_path, batch,
       CASE WHEN batch IS NULL THEN 'ignored'
            WHEN header_line IS NULL OR NOT list_has_all(
                string_split(header_line, chr(9)),
                string_split(CASE name
                    WHEN 'num.txt' THEN 'adsh tag version ddate qtrs uom segments coreg value'
                    ELSE 'adsh cik sic form filed prevrpt' END, ' ')) THEN 'missing_column'
            WHEN count(*) OVER (PARTITION BY batch) = 1 THEN 'unpaired'
            WHEN n_lines = 0 THEN 'no_rows' ELSE 'ok' END AS status,
       n_lines,
       CASE WHEN batch IS NOT NULL THEN header_line <> lag(header_line) OVER (
           PARTITION BY name, batch IS NULL ORDER BY batch) END AS header_changed
FROM listed
