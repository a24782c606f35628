SELECT cik, tag, ddate, sic, industry FROM latest
