WITH
metrics(metric, tag) AS (
    VALUES ('profits', 'NetIncomeLoss'), ('assets', 'Assets'),
           ('stockholders_equity', 'StockholdersEquity'),
           ('capital_expenditures', 'CapitalExpenditures')
),

-- The industry scheme, and the industry of each code that it lists.
scheme_lines AS (
    SELECT line_no, text, count(*) FILTER (text LIKE '%:') OVER (ORDER BY line_no)::INT AS priority
    FROM (SELECT line_no, regexp_replace(line_text, '^\s+|\s+$', '', 'g') AS text
          FROM industry_lines)
    WHERE text <> ''
),
ranges AS (
    SELECT * FROM (
        SELECT left(heading.text, -1) AS industry, priority,
               TRY_CAST(split_part(bounds.text, '-', 1) AS INT) AS sic_lo,
               TRY_CAST(split_part(bounds.text, '-', 2) AS INT) AS sic_hi
        FROM scheme_lines AS bounds JOIN scheme_lines AS heading USING (priority)
        WHERE heading.text LIKE '%:' AND bounds.text NOT LIKE '%:')
    WHERE sic_lo <= sic_hi
),
codes AS (
    SELECT sic::INT AS sic, arg_min(industry, priority) AS listed_industry
    FROM (SELECT *, unnest(generate_series(sic_lo, sic_hi)) AS sic FROM ranges)
    GROUP BY ALL
),

-- The typed tables.
coded_filings AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(sic, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
             THEN TRY_CAST(trunc(TRY_CAST(sic AS DOUBLE)) AS INT) END AS sic)
    FROM filings
),
distinct_filings AS (SELECT DISTINCT * FROM coded_filings),
listings AS (
    SELECT * FROM coded_filings
    QUALIFY row_number() OVER (PARTITION BY adsh ORDER BY batch DESC) = 1
),
dollar_figures AS (
    SELECT batch, adsh, tag, ddate, qtrs, segments, value, cik, sic, filed, form, prevrpt
    FROM facts JOIN distinct_filings USING (batch, adsh)
    WHERE version LIKE 'us-gaap%' AND uom = 'USD' AND value IS NOT NULL AND coreg IS NULL
),
reported AS (
    SELECT batch, adsh, tag, ddate, value, cik, sic, filed FROM dollar_figures
    WHERE qtrs IN (0, 4) AND segments IS NULL AND form = '10-K' AND prevrpt = 0
),
classified AS (
    SELECT reported.*, left(ddate::VARCHAR, 4) AS year,
           coalesce(listed_industry, 'Other') AS industry
    FROM reported LEFT JOIN codes USING (sic)
),

-- Winners among all filings, and among those with an industry code.
latest AS (
    SELECT * FROM classified
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate
        ORDER BY filed DESC, adsh DESC, value DESC, sic DESC NULLS LAST, batch DESC) = 1
),
coded_latest AS (
    SELECT * FROM classified WHERE sic IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed DESC, adsh DESC, value DESC, sic DESC) = 1
),
yearly AS (
    SELECT * REPLACE (year::INT AS year) FROM latest
    QUALIFY ddate = max(ddate) OVER (PARTITION BY cik, tag, year)
),
coded_yearly AS (
    SELECT * REPLACE (year::INT AS year) FROM coded_latest
    QUALIFY ddate = max(ddate) OVER (PARTITION BY cik, tag, year)
),
metric_figures AS (SELECT * FROM coded_latest JOIN metrics USING (tag)),
totals AS (SELECT year, industry, sum(value) AS value, metric FROM metric_figures GROUP BY ALL),
asset_returns AS (
    SELECT cik, year, assets.industry, profit.value::DOUBLE / assets.value::DOUBLE AS ratio
    FROM coded_yearly AS assets JOIN coded_yearly AS profit USING (cik, year)
    WHERE assets.tag = 'Assets' AND profit.tag = 'NetIncomeLoss' AND assets.value > 0
),

-- The quarter files: one row per data line, then one per non-empty field of a known column.
raw_split AS (
    SELECT line_id, file_path, line_text, string_split(header_line, chr(9)) AS header,
           list_transform(
               regexp_extract_all(chr(9) || line_text, '\t(?:"[^"]*"?)?[^\t]*'),
               lambda piece: CASE WHEN piece[2] = '"' THEN split_part(piece, '"', 2)
                                  ELSE piece[2:] END) AS fields
    FROM raw_lines JOIN raw_files USING (file_path)
    WHERE regexp_full_match(file_path, '\d{4}_Q[1-4]/(num|sub)\.txt')
      AND regexp_matches(line_text, '\S')
),
raw_text AS (
    SELECT line_id, file_path, left(file_path, 7) AS batch,
           nullif(fields[list_position(header, 'adsh')], '') AS adsh,
           nullif(fields[list_position(header, 'tag')], '') AS tag,
           nullif(fields[list_position(header, 'version')], '') AS version,
           nullif(fields[list_position(header, 'ddate')], '') AS ddate,
           nullif(fields[list_position(header, 'qtrs')], '') AS qtrs,
           nullif(fields[list_position(header, 'uom')], '') AS uom,
           nullif(fields[list_position(header, 'segments')], '') AS segments,
           nullif(fields[list_position(header, 'coreg')], '') AS coreg,
           nullif(fields[list_position(header, 'value')], '') AS value,
           nullif(fields[list_position(header, 'cik')], '') AS cik,
           nullif(fields[list_position(header, 'sic')], '') AS sic,
           nullif(fields[list_position(header, 'form')], '') AS form,
           nullif(fields[list_position(header, 'filed')], '') AS filed,
           nullif(fields[list_position(header, 'prevrpt')], '') AS prevrpt
    FROM raw_split
),
raw_facts AS (
    SELECT line_id, batch, adsh, tag, version,
           TRY_CAST(regexp_extract(ddate, '^ *[+-]?\d+ *$') AS INT) AS ddate,
           TRY_CAST(regexp_extract(qtrs, '^ *[+-]?\d+ *$') AS INT) AS qtrs,
           uom, segments, coreg,
           TRY_CAST(regexp_extract(value, '^ *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *$')
                    AS DECIMAL(28, 4)) AS value
    FROM raw_text WHERE file_path LIKE '%num.txt'
),
raw_filings AS (
    SELECT line_id, batch, adsh,
           TRY_CAST(regexp_extract(cik, '^ *[+-]?\d+ *$') AS BIGINT) AS cik,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(sic, '^ *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *$')
                                   AS DOUBLE)) AS INT) AS sic,
           form,
           TRY_CAST(regexp_extract(filed, '^ *[+-]?\d+ *$') AS INT) AS filed,
           TRY_CAST(regexp_extract(prevrpt, '^ *[+-]?\d+ *$') AS INT) AS prevrpt
    FROM raw_text WHERE file_path LIKE '%sub.txt'
),
raw_reported AS (
    SELECT batch, adsh, tag, ddate, value, cik, sic, filed, left(ddate::VARCHAR, 4) AS year,
           coalesce(listed_industry, 'Other') AS industry,
           row_number() OVER (ORDER BY filed NULLS FIRST, adsh, value, sic NULLS FIRST) AS standing
    FROM raw_facts
    JOIN (SELECT DISTINCT * EXCLUDE (line_id) FROM raw_filings) USING (batch, adsh)
    LEFT JOIN codes USING (sic)
    WHERE version LIKE 'us-gaap%' AND uom = 'USD' AND qtrs IN (0, 4) AND value IS NOT NULL
      AND segments IS NULL AND coreg IS NULL AND form = '10-K' AND prevrpt = 0
)
