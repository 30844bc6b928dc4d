WITH d AS (SELECT coalesce(sum(n), 0)::BIGINT AS unexpected_count
           FROM (SELECT count(*) AS n FROM silver_tickets WHERE tweet_id IS NOT NULL
                 GROUP BY tweet_id HAVING count(*) > 1))
SELECT (SELECT count(*) FROM silver_tickets) AS element_count, unexpected_count, unexpected_count = 0 AS success
FROM d
