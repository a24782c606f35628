SELECT cik, tag, ddate, value, filed, adsh, batch, sic FROM latest
