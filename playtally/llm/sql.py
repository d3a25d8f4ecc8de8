"""DuckDB reference queries for testing the corpus logic that can be expressed in SQL."""

from __future__ import annotations

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORD_FREQUENCY_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest({_WORDS_SQL.format(text=_LOWER_CASE_SQL)} || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT CAST(sum(seen) AS BIGINT) AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

CROSS_SITE_LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes
    FROM lines
)
SELECT doc_id, any_value(d.source) AS site, count(line) AS n_lines,
       count(*) FILTER (goes) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes),
                if(count(line) > 0, '', NULL)) AS text
FROM documents d LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES_REMOVED_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS size
    FROM (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS found FROM documents)
),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
starts AS (
    SELECT *, place + 49 <= size AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
