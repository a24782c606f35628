WITH joined AS (SELECT reported.* FROM reported JOIN filings USING (batch, adsh))
SELECT *, n_rows = n_keys AS is_unique
FROM (SELECT 'joined' AS stage, count(*) AS n_rows, count(DISTINCT (cik, tag, ddate)) AS n_keys
      FROM joined
      UNION ALL
      SELECT 'latest', count(*), count(DISTINCT (cik, tag, ddate)) FROM latest)
