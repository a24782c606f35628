SELECT date_trunc('week', moment)::DATE AS week_start, form, count(*) AS n_filings,
       count(*) FILTER (prevrpt <> 0) AS n_amended,
       count(*) FILTER (batch > year(moment) || '_Q' || quarter(moment)) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(accepted)) AS moment FROM distinct_filings)
GROUP BY ALL
