"""DuckDB reference queries for the corpus jobs that produce exact results."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS "rank",
       vec_id, score
FROM scored
QUALIFY "rank" <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
              AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), ones AS (
    SELECT lang, w1 AS phrase, count(*) AS f FROM places GROUP BY ALL
), twos AS (
    SELECT lang, w1 || ' ' || w2 AS phrase, count(*) AS f, w1, w2
    FROM places WHERE w2 IS NOT NULL GROUP BY ALL HAVING f >= 10
), threes AS (
    SELECT lang, w1 || ' ' || w2 || ' ' || w3 AS phrase, count(*) AS f, w1, w3,
           w1 || ' ' || w2 AS front, w2 || ' ' || w3 AS back
    FROM places WHERE w3 IS NOT NULL GROUP BY ALL HAVING f >= 10
), counts AS (
    FROM ones UNION ALL SELECT lang, phrase, f FROM twos
), absorbed AS (
    SELECT lang, phrase
    FROM twos JOIN (SELECT lang, unnest([front, back]) AS phrase, f AS longer FROM threes) USING (lang, phrase)
    WHERE 100 * longer >= 50 * f
), cuts AS (
    SELECT lang, phrase, f AS a, 1 AS k, w1 AS head, w2 AS rest FROM twos ANTI JOIN absorbed USING (lang, phrase)
    UNION ALL SELECT lang, phrase, f, 1, w1, back FROM threes
    UNION ALL SELECT lang, phrase, f, 2, front, w3 FROM threes
), scored AS (
    SELECT c.lang, c.phrase, a, l.f AS l, r.f AS r,
           CAST(CAST(a AS HUGEINT) * a * 1000000 // (CAST(l.f AS HUGEINT) * r.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.phrase = c.head
    JOIN counts r ON r.lang = c.lang AND r.phrase = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS "rank",
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY "rank" <= 2000
"""
