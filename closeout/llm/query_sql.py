"""DuckDB equivalents of the ``queries`` that can be expressed in SQL, over views named after the tables.

These are brute-force implementations: they compare all possible matches without pruning or indexing.
"""

_FOLDED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SIMILARITY_COMPONENTS = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
word AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingle AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS run
    FROM word WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
),
sized AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingle a JOIN shingle b USING (run) GROUP BY ALL
),
link AS MATERIALIZED (
    SELECT one, other FROM overlap JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN link ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sized JOIN reach USING (doc_id) GROUP BY ALL
"""

_WORDS = rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
CONTAMINATION = f"""
WITH
split AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
onward AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM word
),
item AS (SELECT item_id, {_WORDS} AS words FROM benchmark WHERE len(words) > 0),
passage AS (
    SELECT item_id, unnest([words[n : n + 12] FOR n IN range(1, greatest(len(words) - 11, 2))]) AS run FROM item
),
candidate AS MATERIALIZED (
    SELECT doc_id, place, size, words[1:size] AS run
    FROM onward JOIN (SELECT DISTINCT len(run) AS size FROM passage) ON size <= len(words)
),
hit AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS hit
    FROM candidate JOIN passage USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vector AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vector q JOIN vector c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

COLLOCATIONS = rf"""
WITH
piece AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_FOLDED}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS MATERIALIZED (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM piece),
total AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
occurrence AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM split)
),
frequent AS MATERIALIZED (
    SELECT lang, run, array_to_string(run, ' ') AS phrase, count(*) AS f
    FROM occurrence GROUP BY lang, run HAVING f >= 100
),
cut AS (SELECT *, unnest(range(1, len(run))) AS k FROM frequent),
weakest AS (
    SELECT cut.lang, cut.phrase, cut.f AS a, head.f AS l, tail.f AS r, n,
        ((1000::HUGEINT * cut.f * n) // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cut
    JOIN total ON total.lang = cut.lang
    JOIN frequent head ON head.lang = cut.lang AND head.run = cut.run[:k]
    JOIN frequent tail ON tail.lang = cut.lang AND tail.run = cut.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = weakest.lang AND longer.phrase <> weakest.phrase AND longer.f >= a
        AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
)
QUALIFY rank <= 2000
"""
