SELECT batch,
       CASE WHEN version NOT LIKE 'us-gaap%' THEN 'taxonomy'
            WHEN value IS NULL THEN 'no_value'
            WHEN segments IS NOT NULL THEN 'segment'
            WHEN coreg IS NOT NULL THEN 'coregistrant'
            WHEN uom <> 'USD' THEN 'unit'
            WHEN qtrs NOT IN (0, 4) THEN 'duration'
            WHEN metric IS NULL THEN 'tag'
            WHEN cik IS NULL THEN 'no_filing'
            WHEN prevrpt <> 0 THEN 'amended'
            WHEN form <> '10-K' THEN 'form'
            WHEN sic IS NULL THEN 'no_sic'
            ELSE 'kept' END AS outcome,
       count(*) AS n_facts
FROM facts LEFT JOIN distinct_filings USING (batch, adsh) LEFT JOIN metrics USING (tag)
GROUP BY ALL
