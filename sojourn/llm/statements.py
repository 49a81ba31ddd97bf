"""Reference DuckDB SQL for validating the corpus queries that can be expressed in SQL."""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

URL_VERDICTS = """
WITH rules(action, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(action, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""

LINE_DEDUP = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(source, '') AS host, string_split(text, chr(10)) AS lines,
           list_filter(
               string_split(regexp_replace(text, '[.!?] |[。！？]', '\0' || chr(10), 'g'), chr(10)),
               lambda part: regexp_matches(part, '[^ \t\r]')) AS sentences
    FROM documents
), different AS (
    SELECT DISTINCT host, lines, sentences FROM split
), totals AS (
    SELECT host, count(*) AS total FROM different GROUP BY host
), counted AS (
    SELECT host, line, count(*) AS n
    FROM (SELECT host, unnest(list_distinct(lines)) AS line FROM different)
    WHERE regexp_matches(line, '[^ \t\r]')
    GROUP BY ALL
), boilerplate AS (
    SELECT host, list(line) AS unwanted
    FROM counted JOIN totals USING (host)
    WHERE n >= 3 AND n / total > 0.02
    GROUP BY host
), counted_sentences AS (
    SELECT host, sentence, count(*) AS n
    FROM (SELECT host, unnest(list_distinct(sentences)) AS sentence FROM different)
    GROUP BY ALL
), common AS (
    SELECT host, list(sentence) AS frequent
    FROM counted_sentences JOIN totals USING (host)
    WHERE n >= 3 AND n / total > 0.02
    GROUP BY host
), stripped AS (
    SELECT *,
           list_filter(lines, lambda line: NOT list_contains(coalesce(unwanted, []), line)) AS rest,
           list_filter(sentences, lambda part: list_contains(frequent, part)) AS repeated,
           length(array_to_string(repeated, '')) / length(array_to_string(sentences, '')) AS shared
    FROM split LEFT JOIN boilerplate USING (host) LEFT JOIN common USING (host)
), cleaned AS (
    SELECT *, CASE WHEN shared > 0.8 THEN lines ELSE rest END AS kept FROM stripped
)
SELECT doc_id, source,
       CASE WHEN len(kept) = 0 THEN '' ELSE array_to_string(kept, chr(10)) END AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(lines) - len(kept), 0) AS n_removed_lines
FROM cleaned
"""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS (
    SELECT item, n,
           unnest(list_transform(range(1, len(words) - n + 2),
                                 lambda i: array_to_string(words[i:i + n - 1], ' '))) AS run
    FROM items WHERE n > 0
), runs AS (
    SELECT doc, unnest(range(1, len(words) - n + 2)) AS start,
           unnest(list_transform(range(1, len(words) - n + 2),
                                 lambda i: array_to_string(words[i:i + n - 1], ' '))) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS ids
    FROM (SELECT doc, item, unnest(range(start, start + n)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON hits.doc = docs.doc
"""
