WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector,
        row_number() OVER (ORDER BY sha256('3:' || vec_id), vector) - 1 AS number
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS MATERIALIZED (
    SELECT number, vec_id, unnest(range(64)) AS component, unnest(vector) AS x FROM vectors
), centroids (step, cluster, component, centre) AS (
    SELECT 0, number, component, x FROM components WHERE number < 8
    UNION ALL
    SELECT step + 1, cluster, component, coalesce(mean, centre)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, component,
            (sum(x) // count(*) - (sum(x) % count(*) < 0)::INTEGER)::BIGINT AS mean
        FROM components
        JOIN (
            SELECT number, min_by(cluster, (distance, cluster)) AS cluster
            FROM (
                SELECT number, cluster, sum((x - centre) * (x - centre)) AS distance
                FROM components JOIN centroids USING (component)
                GROUP BY ALL
            )
            GROUP BY ALL
        ) USING (number)
        GROUP BY ALL
    ) USING (cluster, component)
    WHERE step < 10
), assigned AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre)) AS distance,
        string_agg(centre, ',' ORDER BY component) AS centroid
    FROM components JOIN centroids USING (component)
    WHERE step = 10
    GROUP BY number, vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(centroid) AS centroid_sha256
FROM assigned
