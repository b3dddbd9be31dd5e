"""Reference corpus queries in DuckDB SQL, comparing strings without hashing. Tests check Spark results against these."""

_WORD = r"'[^\x20\x09-\x0D]+'"

DOCUMENT_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words FROM documents
),
windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([concat_ws(' ', words[n], words[n + 1], words[n + 2]) FOR n IN range(1, len(words) - 1)]) AS three
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM windows, range(3) steps(step) GROUP BY ALL),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), {_WORD}) AS normalised
    FROM (SELECT doc_id, source, min(doc_id) OVER (PARTITION BY source, body) AS original, body FROM texts),
         unnest(string_split(body, chr(10))) split(line)
    WHERE len(normalised) > 0
),
judged_lines AS (
    SELECT doc_id, line, len(normalised) AS words,
           count(DISTINCT original) OVER (PARTITION BY lines.source, normalised) > greatest(5, 0.002 * size) AS frequent
    FROM lines JOIN (SELECT source, count(DISTINCT body) AS size FROM texts GROUP BY ALL) hosts
         ON lines.source IS NOT DISTINCT FROM hosts.source
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated, count(*) FILTER (frequent) AS shared_lines,
           (sum(words) FILTER (frequent))::BIGINT AS shared_words
    FROM judged_lines GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words || [''], '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(repeated, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(shared_words, 0) <= n_words AS kept,
       coalesce(shared_lines, 0) AS n_boilerplate_lines, coalesce(shared_words, 0) AS n_boilerplate_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body,
           regexp_extract_all(body, {_WORD}) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM texts WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
