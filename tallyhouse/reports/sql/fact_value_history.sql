WITH days AS (
    FROM reported
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate, filed ORDER BY adsh DESC, value DESC) = 1
), changes AS (
    FROM days
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY cik, tag, ddate ORDER BY filed)
)
SELECT cik, tag, ddate, (row_number() OVER history)::INT AS version_no, value, adsh,
       filed AS valid_from, lead(filed) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY cik, tag, ddate ORDER BY filed)
