"""Reference queries in DuckDB SQL for the corpus job output columns that do not require a model.

The queries read views named after the tables and are not designed to scale. Tests compare job output against them.
"""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

URL_RULES_SQL = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), located AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("parts.host")} AS host, parts.path AS path
    FROM (SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages)
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, {_WORD_PATTERN_SQL}), ' ')) AS token
    FROM documents JOIN checksums USING (doc_id)
    WHERE step = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

TEXT_STATS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN_SQL}) AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN_SQL})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
