SELECT cik, ddate, a.value AS assets, l.value AS liabilities, e.value AS equity,
       (a.value - l.value - e.value)::DECIMAL(38, 4) AS gap,
       a.adsh = l.adsh AND l.adsh = e.adsh AS same_filing
FROM latest AS a JOIN latest AS l USING (cik, ddate) JOIN latest AS e USING (cik, ddate)
WHERE a.tag = 'Assets' AND l.tag = 'Liabilities' AND e.tag = 'StockholdersEquity' AND gap <> 0
