SELECT point_id, CAST(len(vector) AS INTEGER) AS dim,
       sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
FROM chunk_points
