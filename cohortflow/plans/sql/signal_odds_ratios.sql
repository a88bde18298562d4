WITH tables AS (
    SELECT if(stage_number = 6, 'had_intent', 'reached_' || stage) AS signal,
           count(*) FILTER (shown AND did_switch) AS a, count(*) FILTER (shown AND NOT did_switch) AS b,
           count(*) FILTER (NOT shown AND did_switch) AS c, count(*) FILTER (NOT shown AND NOT did_switch) AS d
    FROM stages
    LEFT JOIN (
        SELECT did_switch, unnest([2, 3, 4, 5, 6]) AS stage_number,
               unnest([2 IN seen, 3 IN seen, 4 IN seen, 5 IN seen, ever_intent]) AS shown
        FROM cohort
    ) USING (stage_number)
    WHERE stage_number > 1
    GROUP BY ALL
)
SELECT signal, a + b AS mortgage_count, a * d / nullif(b * c, 0) AS odds_ratio FROM tables
