"""DuckDB reference queries for cross-checking the corpus operators that have exact results."""

_WORDS_CTE = r"""
worded AS MATERIALIZED (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def _build_windows_cte(ngram_size: int) -> str:
    """Build the `windows` CTE: each word n-gram of a document as `phrase`, with its 1-based start position `first`."""
    return f"""
placed AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM worded),
windows AS MATERIALIZED (
    SELECT doc_id, place AS first, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {ngram_size}
)"""


BASE_MEASURES = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(3)},
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT first + shift) AS n FROM repeated, range(3) shifts (shift) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

WORDS_OUTSIDE_REPEATS = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(35)},
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT doc_id, first + shift AS place FROM repeated, range(35) shifts (shift)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE}, {_build_windows_cte(5)},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, phrase FROM windows
        UNION ALL SELECT doc_id, array_to_string(words, ' ') FROM worded WHERE len(words) BETWEEN 1 AND 4
    )
),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id a, y.doc_id b, count(*) shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
),
reach (doc_id, other) AS (SELECT doc_id, doc_id FROM worded UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

SOURCE_SIZES = f"""
WITH {_WORDS_CTE}
SELECT doc_id, len(words) AS size, sum(len(words)) OVER (PARTITION BY source)::BIGINT AS source_size FROM worded
"""
