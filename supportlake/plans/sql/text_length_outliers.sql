SELECT tweet_id, author_id, CAST(length(text) AS INTEGER) AS length,
       CASE WHEN length(text) < 5 THEN 'short' ELSE 'long' END AS side
FROM silver_tickets
WHERE text IS NOT NULL AND (length(text) < 5 OR length(text) > 5000)
