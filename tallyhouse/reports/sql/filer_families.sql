WITH RECURSIVE named AS (
    SELECT cik, TRY_CAST(piece AS BIGINT) AS partner
    FROM (SELECT cik, unnest(string_split(aciks, ' ')) AS piece FROM filings)
    WHERE regexp_full_match(piece, '[0-9]{1,18}')
), links AS (
    SELECT cik, partner FROM named UNION SELECT partner, cik FROM named
), reached(cik, relative) AS (
    SELECT cik, cik FROM (SELECT cik FROM filings UNION SELECT cik FROM links)
    UNION
    SELECT reached.cik, partner FROM reached JOIN links ON links.cik = reached.relative
)
SELECT cik, min(relative) AS family_id, count(*) AS family_size,
       cik IN (SELECT cik FROM filings) AS is_filer
FROM reached
GROUP BY cik
