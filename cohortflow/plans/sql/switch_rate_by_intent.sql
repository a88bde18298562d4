WITH groups AS (
    SELECT ever_intent, count(*) FILTER (did_switch) AS switched, count(*) AS mortgage_count,
           switched / nullif(count(*) - switched, 0) AS odds
    FROM whole_book GROUP BY ever_intent
)
SELECT ever_intent::INT AS had_intent, if(ever_intent, 'Showed intent', 'No intent signal') AS intent_label,
       switched, mortgage_count, 100 * switched / mortgage_count AS switch_rate,
       (SELECT odds FROM groups WHERE ever_intent) / (SELECT nullif(odds, 0) FROM groups WHERE NOT ever_intent)
           AS odds_ratio
FROM groups
