"""What some corpus queries return, stated a second time in plain DuckDB SQL. The tests hold the queries to it."""

RULE_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_covered FROM repeated, range(3) AS steps(step) GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_no)
), judged AS (
    SELECT *, n_words < 50 AS few, 100 * n_repeat_words > 50 * n_words AS repetitive,
           100 * n_symbols > 10 * n_words AS symbols, word_chars < 2 * n_words AS short_words,
           word_chars > 12 * n_words AS long_words, 100 * n_dup_lines > 50 * n_lines AS same_lines,
           100 * n_capitals > 50 * n_letters AS shouting, 100 * n_letters < 60 * word_chars AS unlettered
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, few OR repetitive AS base_failed,
       NOT (base_failed OR symbols OR shouting)
           AND short_words::INT + long_words::INT + same_lines::INT + unlettered::INT <= 1 AS kept,
       few::BIGINT + 2 * repetitive::INT + 4 * symbols::INT + 8 * short_words::INT + 16 * long_words::INT
           + 32 * same_lines::INT + 64 * shouting::INT + 128 * unlettered::INT AS failures,
       2 AS policy_version
FROM judged
"""

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
                  PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
              ) AS phrase
    FROM placed
), ranked AS (
    SELECT row_no, place, word,
           place + 19 <= n_words AND rank() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen_before
    FROM windows
), kept AS (
    SELECT row_no, place, word FROM ranked
    QUALIFY NOT bool_or(seen_before) OVER (PARTITION BY row_no ORDER BY place ROWS 19 PRECEDING)
), joined AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN joined USING (row_no)
"""

FREQUENT_LINE_REMOVAL_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed
), frequent AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped
    FROM keyed LEFT JOIN frequent USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
