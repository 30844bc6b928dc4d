SELECT tweet_id, count(*) AS rows, count(DISTINCT text) AS distinct_texts,
       list_sort(list(DISTINCT author_id) FILTER (WHERE author_id IS NOT NULL)) AS authors
FROM silver_tickets
WHERE tweet_id IS NOT NULL
GROUP BY tweet_id
HAVING count(*) > 1
