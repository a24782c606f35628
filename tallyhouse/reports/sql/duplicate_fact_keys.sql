SELECT batch, adsh, tag, version, ddate, qtrs, uom, segments, coreg, count(*) AS n_rows,
       min(value) AS low_value, max(value) AS high_value,
       count(DISTINCT coalesce(value::VARCHAR, 'none')) > 1 AS conflicting
FROM facts
GROUP BY ALL
HAVING count(*) > 1
