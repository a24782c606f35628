WITH known AS (
    FROM classified JOIN metrics USING (tag)
    JOIN generate_series(20091231, 20241231, 10000) AS year_ends(as_of) ON filed <= as_of
    WHERE sic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, cik, tag, ddate
                               ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) = 1
)
SELECT as_of::INT AS as_of, year, industry, metric, sum(value) AS value FROM known GROUP BY ALL
