WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached(vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(target) AS component_id,
    vec_id = min(target) AS kept
FROM reached GROUP BY vec_id ORDER BY vec_id
