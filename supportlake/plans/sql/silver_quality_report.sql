WITH n AS (SELECT count(*) AS rows_,
                  count(*) FILTER (WHERE tweet_id IS NULL) AS n_id,
                  count(*) FILTER (WHERE author_id IS NULL) AS n_author,
                  count(*) FILTER (WHERE text IS NULL) AS n_text,
                  count(*) FILTER (WHERE created_at IS NULL) AS n_created,
                  count(*) FILTER (WHERE text IS NOT NULL AND (length(text) < 5 OR length(text) > 5000)) AS n_len
           FROM silver_tickets),
     d AS (SELECT coalesce(sum(c), 0)::BIGINT AS n_dup
           FROM (SELECT count(*) AS c FROM silver_tickets WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) > 1)),
     checks AS (
       SELECT 'not_null' AS expectation, 'tweet_id' AS column_name, rows_ AS element_count, n_id AS unexpected_count FROM n
       UNION ALL SELECT 'not_null', 'author_id', rows_, n_author FROM n
       UNION ALL SELECT 'not_null', 'text', rows_, n_text FROM n
       UNION ALL SELECT 'not_null', 'created_at', rows_, n_created FROM n
       UNION ALL SELECT 'unique', 'tweet_id', rows_, n_dup FROM n, d
       UNION ALL SELECT 'length_between', 'text', rows_, n_len FROM n)
SELECT expectation, column_name, element_count, unexpected_count, unexpected_count = 0 AS success,
       bool_and(unexpected_count = 0) OVER () AS suite_success
FROM checks
