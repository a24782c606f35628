SELECT tag, industry, cik, year, value FROM latest WHERE tag = 'NetIncomeLoss'
