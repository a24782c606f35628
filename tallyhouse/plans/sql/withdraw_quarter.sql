WITH remaining AS (
    SELECT cik, tag, ddate, value AS new_value, adsh AS new_adsh
    FROM reported WHERE batch <> '2023_Q1'
    QUALIFY row_number() OVER (
        PARTITION BY cik, tag, ddate ORDER BY filed DESC, adsh DESC, value DESC) = 1
)
SELECT cik, tag, ddate, value AS old_value, adsh AS old_adsh, new_value, new_adsh,
       CASE WHEN new_value IS NULL THEN 'deleted' ELSE 'reverted' END AS action
FROM latest LEFT JOIN remaining USING (cik, tag, ddate)
WHERE new_value IS DISTINCT FROM value OR new_adsh <> adsh
