WITH counted AS (
    FROM (SELECT 'mortgages' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM mortgages)
    UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'applicants' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM applicants)
    UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'consumer_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM consumer_events)
    UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
SELECT table_name, column_name, row_count - non_null_count AS null_count, 100 * null_count / row_count AS null_pct
FROM counted
WHERE non_null_count < row_count
