FROM (
    SELECT 'mortgages' AS table_name, (row_number() OVER (ORDER BY mortgage_id))::INT AS row_position,
           COLUMNS(*)::VARCHAR
    FROM mortgages
    QUALIFY row_position <= 5
) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_position))))
UNION ALL
FROM (
    SELECT 'applicants' AS table_name, (row_number() OVER (ORDER BY applicant_id))::INT AS row_position,
           COLUMNS(*)::VARCHAR
    FROM applicants
    QUALIFY row_position <= 5
) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_position))))
UNION ALL
FROM (
    SELECT 'consumer_events' AS table_name, (row_number() OVER (ORDER BY event_id))::INT AS row_position,
           COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (strftime(event_created_date, '%Y-%m-%d %H:%M:%S') AS event_created_date)
          FROM consumer_events)
    QUALIFY row_position <= 5
) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_position))))
