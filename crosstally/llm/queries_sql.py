"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""


def build_conversation_digests_sql(relation: str) -> str:
    """Build the SQL that computes digests of the chat logs in a table or subquery."""
    control_token_pattern = r"'<\\*(turn|says|/turn)>'"
    return f"""
    WITH filled AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {relation}
    ), joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), ''
                       ORDER BY turn NULLS LAST, role, text) AS turns,
            string_agg(if(role = 'assistant', text, ''), ''
                       ORDER BY turn NULLS LAST, role, text) AS loss,
            sum(length('<turn>' || role || '<says>' || text || '</turn>' || chr(10))
                + len(regexp_extract_all(role || ' ' || text, {control_token_pattern}))) AS chars
        FROM filled GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars,
        sha256(loss) AS loss_sha256, chars::BIGINT AS formatted_chars
    FROM joined"""


CONVERSATION_DIGESTS = build_conversation_digests_sql("conversations")

REPEATED_PASSAGES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        QUALIFY count(*) OVER ahead = 20
    ), repeats AS (
        SELECT doc_id, place FROM windows
        QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
    ), removed AS (
        SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
    ), kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""

_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_NORMALISED_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item, words[first:first + 9] AS phrase
        FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(first)
        WHERE len(words) > 0
    ), words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    ), ahead AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS following
        FROM words
    ), phrases AS (
        SELECT doc_id, place, following[1:width] AS phrase
        FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM windows)
    ), hits AS (
        SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS place
        FROM phrases JOIN windows USING (phrase)
    ), found AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
        found.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN found USING (doc_id)"""
