"""DuckDB reference queries for the parts of the corpus query results that plain SQL can express.

The tests compare them with the Spark results. They are written for clarity rather than scale.
"""

_LOWER_ASCII_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS other FROM items
    UNION SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id,
           list_distinct([array_to_string(words[i:i + 2], ' ')
                          FOR i IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL}, {_WORD_PATTERN}) AS words FROM documents)
), held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items
), links AS (
    SELECT x.id AS a, y.id AS b FROM held x JOIN held y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM items JOIN components USING (id)
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS (
    FROM items WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
                 AND list_bool_or([x <> 0 FOR x IN vector])
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.id <> y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

BASE_LICENSE_POSITIONS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases (label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest([i - 1 FOR i IN range(1, len(words) + 1) IF words[i:i + len(phrase) - 1] = phrase]) AS start
    FROM texts, phrases
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, three) AS n_found
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                 unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n FROM windows, range(3) AS shifts (shift)
    WHERE n_found > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
