SELECT count(*) AS element_count,
       count(*) FILTER (WHERE text IS NOT NULL AND (length(text) < 5 OR length(text) > 5000)) AS unexpected_count,
       unexpected_count = 0 AS success
FROM silver_tickets
