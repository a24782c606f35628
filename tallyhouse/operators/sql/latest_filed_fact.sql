SELECT cik, tag, ddate, filed, adsh, value, sic FROM metric_figures
