WITH sizes AS (FROM coded_yearly WHERE tag = 'Assets')
SELECT own.cik, year,
       row_number() OVER (PARTITION BY own.cik, year
                          ORDER BY abs(own.value - peer.value), peer.cik)::INT AS peer_rank,
       industry, peer.cik AS peer_cik, abs(own.value - peer.value)::DECIMAL(38, 4) AS distance
FROM sizes AS own JOIN sizes AS peer USING (year, industry)
WHERE own.cik <> peer.cik
QUALIFY peer_rank <= 5
