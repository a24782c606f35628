SELECT tag, industry, cik, year, value, metric FROM latest JOIN metrics USING (tag)
