SELECT year, industry, metric, sum(value) AS value,
       sum(CASE WHEN is_extra THEN 0 ELSE value END) AS single_value,
       sum(CASE WHEN is_extra THEN value ELSE 0 END) AS extra_value,
       count(*) FILTER (is_extra) AS n_extra
FROM (SELECT *, EXISTS (FROM metric_figures WHERE cik = own.cik AND tag = own.tag
                        AND year = own.year AND ddate > own.ddate) AS is_extra
      FROM metric_figures AS own)
GROUP BY ALL
