WITH shares AS (
    SELECT year, industry, value / sum(value) OVER peers AS share,
           row_number() OVER (peers ORDER BY value DESC) AS place
    FROM coded_yearly
    WHERE tag = 'Assets' AND value > 0
    WINDOW peers AS (PARTITION BY year, industry)
)
SELECT year, industry, count(*) AS n_companies, sum(share * share) AS hhi,
       sum(share) FILTER (place <= 4) AS top_four_share
FROM shares
GROUP BY ALL
