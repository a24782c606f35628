SELECT batch, adsh, tag, version, ddate, qtrs, uom, segments, coreg, value
FROM facts
WHERE qtrs IN (0, 4)
