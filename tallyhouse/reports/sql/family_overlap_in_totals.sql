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
), figures AS (
    SELECT *, cik <> first_value(cik) OVER (
                  PARTITION BY family_id, year, metric ORDER BY abs(value) DESC, cik) AS is_related
    FROM metric_figures
    JOIN (SELECT cik, min(relative) AS family_id FROM reached GROUP BY cik) USING (cik)
)
SELECT year, industry, metric, sum(value) AS value,
       coalesce(sum(value) FILTER (is_related), 0) AS related_value,
       count(DISTINCT cik) FILTER (is_related) AS n_related
FROM figures
GROUP BY ALL
