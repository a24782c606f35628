WITH profits AS (FROM yearly WHERE tag = 'NetIncomeLoss'),
losses AS (
    SELECT *, year - row_number() OVER (PARTITION BY cik ORDER BY year) AS run
    FROM profits WHERE value < 0
), runs AS (
    SELECT cik, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS n_years,
           sum(value) AS total_loss
    FROM losses GROUP BY cik, run
)
SELECT *, EXISTS (FROM profits WHERE cik = runs.cik AND year = runs.last_year + 1) AS recovered
FROM runs
