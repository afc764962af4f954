"""DuckDB reference SQL for the corpus queries, without hashing or pruning. Assumes tables have unique ids."""

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+')"

# Connected components. Requires ``members(id)`` and ``links(one, other)``, with each link listed in both directions.
_CLASSES = """
reached(id, root) AS (SELECT id, id FROM members UNION SELECT other, root FROM reached JOIN links ON one = id),
classes AS (
    SELECT id, min(root) AS root, (SELECT count(*) FROM links WHERE one = id) AS n_links FROM reached GROUP BY id
)"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM members
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), {_CLASSES}
SELECT id AS vec_id, n_links, root AS component_id, id = root AS kept FROM classes"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE members AS (SELECT doc_id AS id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
places AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM members),
shingles AS MATERIALIZED (
    SELECT id, string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           AS shingle
    FROM places QUALIFY place <= greatest(1, n - 4)
    UNION SELECT id, text FROM members WHERE len(words) = 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_CLASSES}
SELECT id AS doc_id, root AS class_id, n_links, id = root AS kept FROM classes"""

# With at most two substituted words, at least one of a window's first three four-word blocks matches exactly.
BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, {_WORDS} AS words FROM documents
    UNION ALL SELECT true, item_id, {_WORDS} FROM benchmark
),
places AS (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT is_item, id,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
),
blocks AS MATERIALIZED (
    SELECT *, words[shift + 1 : shift + 4] AS block
    FROM (SELECT *, unnest([0, 4, 8]) AS shift FROM windows WHERE len(words) = 13)
),
leaks AS (
    SELECT d.id AS doc_id, i.id AS item_id FROM blocks d JOIN blocks i USING (shift, block)
    WHERE i.is_item AND NOT d.is_item AND len([1 FOR pair IN list_zip(d.words, i.words) IF pair[1] = pair[2]]) >= 11
    UNION
    SELECT d.id, i.id FROM windows d JOIN texts i ON len(d.words) >= len(i.words)
    WHERE i.is_item AND NOT d.is_item AND len(i.words) BETWEEN 1 AND 12
      AND len([1 FOR pair IN list_zip(d.words, i.words) IF pair[1] != pair[2]]) <= (len(i.words) >= 7)::INT
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items, min(item_id) AS first_item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""
