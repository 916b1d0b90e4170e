-- Links and groups of embeddings by brute force over all pairs.
WITH RECURSIVE usable AS (
  SELECT vec_id, embedding::DOUBLE[] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
  SELECT a.vec_id, b.vec_id AS other
  FROM usable a JOIN usable b ON a.vec_id != b.vec_id
  WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reachable AS (
  SELECT vec_id, vec_id AS other FROM embeddings
  UNION
  SELECT links.vec_id, reachable.other FROM links JOIN reachable ON links.other = reachable.vec_id
)
SELECT vec_id,
  (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
  min(other) AS component_id,
  min(other) = vec_id AS kept
FROM reachable
GROUP BY vec_id
