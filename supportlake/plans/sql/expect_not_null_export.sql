SELECT c.column_name, count(*) AS element_count,
       count(*) FILTER (WHERE CASE c.column_name WHEN 'tweet_id' THEN t.tweet_id IS NULL
                                                 WHEN 'author_id' THEN t.author_id IS NULL
                                                 WHEN 'text' THEN t.text IS NULL
                                                 ELSE t.created_at IS NULL END) AS unexpected_count,
       unexpected_count = 0 AS success
FROM tweet_export t, (VALUES ('tweet_id'), ('author_id'), ('text'), ('created_at')) c(column_name)
GROUP BY c.column_name
