-- A round trip through CSV must give back silver unchanged, as a multiset.
SELECT tweet_id, author_id, text, created_at
FROM silver_tickets
