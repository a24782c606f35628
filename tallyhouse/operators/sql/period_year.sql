SELECT batch, adsh, tag, ddate, left(ddate::VARCHAR, 4) AS year FROM facts
