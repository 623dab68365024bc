"""DuckDB SQL reference implementations of selected queries, used to compute expected results in tests."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:-3]), unnest(words[2:-2]), unnest(words[3:])) AS shingle
    FROM texts WHERE len(words) >= 3
    UNION ALL
    SELECT doc_id, array_to_string(words, ' ') FROM texts WHERE len(words) IN (1, 2)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

UNIGRAM_BASELINE_SCORES = f"""
WITH texts AS ({_WORDS_SQL}), tokens AS (
    SELECT doc_id, unnest(list_append(words, '')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT list_contains($held_out, doc_id) GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id
"""
