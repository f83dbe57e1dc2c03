"""Brute-force DuckDB SQL reference implementations of some corpus queries, for small tables."""

_LOWER_ASCII_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_CONNECTED_COMPONENTS_CTE = """
    reached(id, root) AS (
        SELECT one, one FROM links UNION SELECT other, root FROM reached JOIN links ON id = one),
    components AS (SELECT id, min(root) AS component FROM reached GROUP BY id)"""

REPEATED_LINE_REMOVAL = rf"""
WITH docs AS (
        SELECT row_number() OVER () AS doc_row, doc_id,
            string_split(coalesce(text, ''), chr(10)) AS lines
        FROM documents),
    lines AS (
        SELECT doc_row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM docs),
    keyed AS (
        SELECT *, regexp_replace(
            {_LOWER_ASCII_TEMPLATE.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS line_key
        FROM lines),
    repeated AS (
        SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
    marked AS (
        SELECT *, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped
        FROM keyed LEFT JOIN repeated USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM marked GROUP BY doc_row, doc_id"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
        SELECT doc_id,
            regexp_extract_all({_LOWER_ASCII_TEMPLATE.format("coalesce(text, '')")}, '[^ \t-\r]+') AS words
        FROM documents),
    shingled AS (
        SELECT doc_id, list_distinct(list_transform(
            range(least(len(words), greatest(len(words) - 3, 1))),
            lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
        FROM docs),
    held AS (SELECT DISTINCT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM shingled),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    {_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component, doc_id) AS component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM shingled LEFT JOIN components ON doc_id = id"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT row_number() OVER () AS vec_row, vec_id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM vectors WHERE vec_id IS NOT NULL AND len(list_filter(v, lambda x: x <> 0)) > 0
            AND len(list_filter(v, lambda x: isfinite(x))) = len(v)),
    links AS (
        SELECT a.vec_row, a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
        WHERE a.vec_row <> b.vec_row
            AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END),
    {_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_row = vectors.vec_row) AS n_links,
    coalesce(component, vec_id) AS component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors LEFT JOIN components ON vec_id = id"""

WEB_ARCHIVE_ROUND_TRIP = """
WITH stored AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(digest, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
        ]), '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM stored"""
