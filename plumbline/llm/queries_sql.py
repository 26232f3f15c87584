"""DuckDB SQL equivalents of ``queries``, run against the corpus tables registered as views."""

# The template-independent digests from ``audit_chats``.
CHAT_DIGESTS = """
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
    ), joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS spoken,
            string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
        FROM turns GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256,
        length(learned) AS loss_chars, sha256(learned) AS loss_sha256
    FROM joined
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BEST_DOCUMENTS = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
    ), lengths AS (
        SELECT doc_id, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS norm
        FROM counts GROUP BY doc_id
    ), weights AS (
        SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS weight
        FROM counts GROUP BY term
    ), scores AS (
        SELECT item_id, doc_id, sum(weight::BIGINT * (1000000000 * tf // (1000 * tf + 12 * norm))) AS score
        FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
        JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
        GROUP BY ALL
    )
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
        doc_id, score::BIGINT AS score
    FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
