-- Exact search by brute force over every (question, point) pair.
WITH q AS (SELECT query_id, vector AS qv FROM support_questions WHERE vector IS NOT NULL),
s AS (
  SELECT q.query_id, p.point_id,
         list_sum(list_transform(list_zip(q.qv, p.vector), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) AS dot,
         sqrt(list_sum(list_transform(q.qv, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))))
           * sqrt(list_sum(list_transform(p.vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS den
  FROM q, chunk_points p),
r AS (SELECT query_id, point_id, CASE WHEN den > 0 THEN dot / den ELSE 0.0 END AS score FROM s)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, point_id) AS INTEGER) AS rank,
       point_id, score
FROM r
QUALIFY rank <= 10
