WITH starts AS (
    SELECT *
    FROM (
        SELECT mortgage_id, mortgage_state, NULL::DATE AS valid_from FROM mortgages
        UNION SELECT mortgage_id, mortgage_state, extract_date FROM mortgage_updates
    )
    QUALIFY [mortgage_state] IS DISTINCT FROM
            lag([mortgage_state]) OVER (PARTITION BY mortgage_id ORDER BY valid_from NULLS FIRST)
)
SELECT mortgage_id, (row_number() OVER versions)::INT AS version_number, mortgage_state, valid_from,
       lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY mortgage_id ORDER BY valid_from NULLS FIRST)
