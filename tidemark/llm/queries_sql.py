"""Equivalent DuckDB SQL for the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM (SELECT DISTINCT * FROM worded)
), windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed QUALIFY place + 13 <= size
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

QUALITY_VERDICTS = r"""
WITH docs AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS text
    FROM documents WHERE doc_id IS NOT NULL
), texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT host, text, min(doc_id) AS first_id FROM docs GROUP BY host, text)
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT id, first_id, host, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
), shared AS (
    SELECT host, normal, min(first_id) AS origin
    FROM lines GROUP BY host, normal HAVING count(DISTINCT id) > 4
), by_line AS (
    SELECT id, count(*) - count(DISTINCT line) AS repeated FROM lines GROUP BY id
), held AS (
    SELECT doc_id, id, origin, len(lines.words) AS size, len(texts.words) AS text_size
    FROM (SELECT DISTINCT * FROM docs) JOIN texts USING (host, text)
    JOIN lines USING (id, host) JOIN shared USING (host, normal)
    QUALIFY origin < doc_id OR 100 * sum(size) OVER (PARTITION BY doc_id, id) <= 50 * text_size
), losses AS (
    SELECT doc_id, id, count(*) AS removed, sum(size) AS removed_words FROM held GROUP BY ALL
), windows AS (
    SELECT id, start, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM (SELECT id, unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS size
          FROM texts)
    QUALIFY start + 3 <= size
), by_window AS (
    SELECT id, count(DISTINCT place) AS covered
    FROM (
        SELECT id, unnest(range(start, start + 3)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY id, run) > 1)
    ) GROUP BY id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(repeated, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
    coalesce(removed, 0) AS n_boilerplate_lines,
    coalesce(removed_words, 0)::BIGINT AS n_boilerplate_words
FROM docs JOIN texts USING (host, text) LEFT JOIN by_line USING (id) LEFT JOIN by_window USING (id)
LEFT JOIN losses USING (doc_id, id)
"""

SOURCE_DIVERGENCE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), uses AS (
    SELECT id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT id) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(id)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL)
), gaps AS (
    SELECT lang, ours.source, theirs.source AS item,
        (ours.p - theirs.p) * (ours.p - theirs.p) // (ours.p + theirs.p) AS gap
    FROM shares ours JOIN shares theirs USING (lang, term)
    UNION ALL
    SELECT lang, ours.source, theirs.source, 0 FROM sources ours JOIN sources theirs USING (lang)
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap)::BIGINT AS value
    FROM gaps WHERE item <> source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
