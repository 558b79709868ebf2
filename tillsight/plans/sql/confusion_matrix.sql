SELECT model, scored_at, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([count(*) FILTER (is_churned = 0 AND score <= 0.5),
               count(*) FILTER (is_churned = 0 AND score > 0.5),
               count(*) FILTER (is_churned = 1 AND score <= 0.5),
               count(*) FILTER (is_churned = 1 AND score > 0.5)]) AS customers
FROM outcomes
GROUP BY model, scored_at
