-- A round trip through CSV must give back the export unchanged, as a multiset.
SELECT tweet_id, author_id, inbound, created_at, text, in_response_to_tweet_id
FROM tweet_export
