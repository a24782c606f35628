SELECT year, quarter, year || '_Q' || quarter AS batch,
       'https://archives.example/statements/' || year || 'q' || quarter || '.zip' AS url
FROM (SELECT year::INT AS year, unnest([1, 2, 3, 4]) AS quarter FROM range(2009, 2026) AS t(year))
WHERE batch || '/num.txt' NOT IN (SELECT file_path FROM raw_files)
   OR batch || '/sub.txt' NOT IN (SELECT file_path FROM raw_files)
