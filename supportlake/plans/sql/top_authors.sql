SELECT CAST(row_number() OVER (ORDER BY count DESC, author_id ASC NULLS FIRST) AS INTEGER) AS rank, author_id, count
FROM (SELECT author_id, count(*) AS count FROM silver_tickets GROUP BY author_id)
QUALIFY rank <= 10
