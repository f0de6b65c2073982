"""Reference versions of the corpus queries expressible in plain DuckDB SQL, not designed to scale."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

BASE_QUALITY_MEASURES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS words_covered
    FROM repeated, range(3) steps(step) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words,
           CASE WHEN len(words) IN (1, 2) THEN [array_to_string(words, ' ')]
                ELSE list_distinct([t[1] || ' ' || t[2] || ' ' || t[3]
                                    FOR t IN list_zip(words, words[2:], words[3:])]) END AS shingles
    FROM documents),
members AS MATERIALIZED (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS partner
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION SELECT partner, doc_id FROM reached JOIN links USING (row_no))
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(r.doc_id) FROM reached r WHERE r.row_no = sets.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_no = sets.row_no) AS n_links
FROM sets
"""
