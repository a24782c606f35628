WITH pairs AS (
    SELECT earlier.industry, greatest(-1, least(1, earlier.ratio)) AS x,
           greatest(-1, least(1, later.ratio)) AS y
    FROM asset_returns AS earlier
    JOIN asset_returns AS later ON later.cik = earlier.cik AND later.year = earlier.year + 1
)
SELECT industry, count(*) AS n_pairs,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM pairs
GROUP BY industry
