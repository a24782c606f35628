WITH breakdowns AS (
    SELECT *, split_part(segments, '=', 1) AS axis, left(split_part(segments, '=', 2), -1) AS member
    FROM dollar_figures
    WHERE tag = 'Revenues' AND qtrs = 4 AND form = '10-K' AND prevrpt = 0
      AND regexp_full_match(segments, '[^=;]+=[^=;]+;')
    QUALIFY rank() OVER (PARTITION BY cik, ddate, axis ORDER BY filed DESC, adsh DESC) = 1
)
SELECT *, CASE WHEN sum(value) OVER whole > 0 THEN value / sum(value) OVER whole END AS share
FROM (SELECT cik, ddate, axis, member, max(value) AS value FROM breakdowns GROUP BY ALL)
WINDOW whole AS (PARTITION BY cik, ddate, axis)
