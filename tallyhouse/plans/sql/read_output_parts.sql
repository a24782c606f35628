SELECT cik, tag, ddate, value FROM latest
