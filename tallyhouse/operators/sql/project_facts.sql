SELECT batch, adsh, tag, ddate, value
FROM facts
WHERE version LIKE 'us-gaap%' AND uom = 'USD' AND qtrs IN (0, 4) AND value IS NOT NULL
  AND segments IS NULL AND coreg IS NULL AND tag IN (SELECT tag FROM metrics)
