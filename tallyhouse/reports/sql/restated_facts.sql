WITH original AS (
    FROM reported
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed, adsh DESC, value DESC) = 1
)
SELECT cik, tag, ddate, original.filed AS first_filed, latest.filed AS latest_filed,
       original.value AS original_value, latest.value AS latest_value,
       (latest.value - original.value)::DECIMAL(38, 4) AS difference,
       CASE WHEN latest.value + original.value = 0 THEN 'sign'
            WHEN latest.value = original.value * 1000 OR original.value = latest.value * 1000
                THEN 'scale'
            ELSE 'revision' END AS kind
FROM latest JOIN original USING (cik, tag, ddate)
WHERE latest.value <> original.value
