-- For every fiftieth embedding, the ten others with the fewest different sign bits, by trying all of them.
WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INT FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code))::INT AS distance
    FROM codes q JOIN codes c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank, vec_id, distance
FROM pairs QUALIFY rank <= 10
