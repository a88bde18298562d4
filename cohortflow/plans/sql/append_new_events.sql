SELECT *, (extract_date - event_created_date::DATE)::INT AS days_late FROM kept_events
