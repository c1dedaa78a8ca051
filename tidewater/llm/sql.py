"""DuckDB reference queries for the parts of the corpus jobs that SQL can express. Tests compare job output to these."""

_WORDS_EXPR = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.n + b.n - common)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

EXACT_VECTOR_SEARCH = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""

# The columns of `class_model_scores` that do not depend on the classes.
UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token
        FROM documents
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
