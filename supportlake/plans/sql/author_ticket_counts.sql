SELECT author_id, count(*) AS count
FROM silver_tickets
GROUP BY author_id
