SELECT tweet_id, author_id, text, created_at
FROM silver_tickets
WHERE false
