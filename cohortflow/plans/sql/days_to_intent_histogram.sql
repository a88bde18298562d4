WITH span AS (
    SELECT if(min(days_to_intent) = max(days_to_intent), 0.5, 0) AS margin,
           min(days_to_intent) - margin AS lowest, (max(days_to_intent) + margin - lowest) * 0.025 AS width
    FROM cohort HAVING count(days_to_intent) > 0
),
bins AS (
    SELECT bin_number::INT AS bin_number, lowest + bin_number * width AS low, low + width AS high
    FROM (SELECT *, unnest(range(40)) AS bin_number FROM span)
)
SELECT bin_number, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge, count(days_to_intent) AS mortgage_count
FROM bins LEFT JOIN cohort ON days_to_intent >= low AND days_to_intent < high + (bin_number = 39)::INT
GROUP BY ALL
