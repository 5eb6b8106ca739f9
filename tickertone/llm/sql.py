"""DuckDB SQL reference implementations of the exact corpus jobs."""

EQUAL_TEXT_GROUPS = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

BEST_BM25_MATCHES = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS n_terms
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS all_terms FROM postings
), impacts AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
           25 + (75 * n_terms * n_documents) // all_terms AS norm,
           weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term) WHERE is_item GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""

# DuckDB has no CRC-32 function, so the folds table supplies the held_out flag for each doc_id.
WORD_UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), corpus AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), corpus
GROUP BY ALL
"""
