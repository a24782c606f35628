SELECT batch, adsh, filings.sic AS sic_text, distinct_filings.sic
FROM filings JOIN distinct_filings USING (batch, adsh)
