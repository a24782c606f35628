WITH marked_facts AS (
    SELECT batch, adsh IN (SELECT adsh FROM filings) AS is_known,
           NOT EXISTS (FROM filings WHERE batch = facts.batch AND adsh = facts.adsh) AS is_orphan
    FROM facts
), marked_filings AS (
    SELECT batch, adsh,
           NOT EXISTS (FROM facts WHERE batch = own.batch AND adsh = own.adsh) AS is_empty,
           EXISTS (FROM filings WHERE batch < own.batch AND adsh = own.adsh) AS is_relisted
    FROM filings AS own
)
SELECT batch, count(is_orphan) AS n_facts, count(*) FILTER (is_orphan) AS n_orphan_facts,
       count(*) FILTER (is_orphan AND is_known) AS n_misplaced_facts,
       count(DISTINCT adsh) AS n_filings, count(adsh) - count(DISTINCT adsh) AS n_repeated_filings,
       count(DISTINCT adsh) FILTER (is_empty) AS n_empty_filings,
       count(DISTINCT adsh) FILTER (is_relisted) AS n_relisted_filings
FROM (FROM marked_facts UNION ALL BY NAME FROM marked_filings)
GROUP BY batch
