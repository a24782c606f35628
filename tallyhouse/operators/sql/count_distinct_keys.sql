SELECT count(DISTINCT (cik, tag, ddate)) AS n_keys FROM reported
