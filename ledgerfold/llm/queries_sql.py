"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Tables are read as views of the same name."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS packed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY packed) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(packed) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY packed ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, first_value(page_id) OVER copies AS first_id,
           row_number() OVER copies > 1 AND strlen(payload) >= 100 AS revisits
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, first_id, NULL) AS refers_to
FROM ranked
"""

COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) sizes(size)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), inner_phrases AS (
    SELECT lang, words[i : j] AS words, max(f) AS longer
    FROM frequent, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(frequent.words) AND j - i + 1 < len(frequent.words)
    GROUP BY 1, 2
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM frequent LEFT JOIN inner_phrases USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
