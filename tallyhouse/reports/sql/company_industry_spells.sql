WITH numbered AS (
    SELECT cik, filed, coalesce(listed_industry, 'Other') AS industry,
           row_number() OVER (PARTITION BY cik ORDER BY filed, adsh) AS overall,
           row_number() OVER (PARTITION BY cik, industry ORDER BY filed, adsh) AS in_industry
    FROM listings LEFT JOIN codes USING (sic)
    WHERE sic IS NOT NULL
)
SELECT cik, (row_number() OVER spells)::INT AS spell_no, industry,
       lag(industry) OVER spells AS previous_industry, min(filed) AS valid_from,
       lead(min(filed)) OVER spells AS valid_to, count(*) AS n_filings
FROM numbered
GROUP BY cik, industry, overall - in_industry
WINDOW spells AS (PARTITION BY cik ORDER BY min(overall))
