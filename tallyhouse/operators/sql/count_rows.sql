SELECT count(*) AS n_rows FROM latest
