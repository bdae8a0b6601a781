-- Links between vectors of one label at a cosine of 0.93 or more, found by comparing all of them, and their classes.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
linked AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93
),
reach (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN linked ON a = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM linked WHERE a = vec_id) AS n_links,
    min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
