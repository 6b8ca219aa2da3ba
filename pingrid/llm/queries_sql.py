"""DuckDB reference SQL for cross-checking the parts of the corpus queries that need no model."""

from pingrid.llm.queries import URL_LIST

_RULES = ", ".join(
    f"('{rule.verdict}', '{rule.host}', '{rule.path}')" for rule in URL_LIST
)
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LISTED_URL_VERDICTS = f"""
WITH rules (verdict, host, path) AS (VALUES {_RULES}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
runs AS (
    SELECT lang, size,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)])
               AS phrase
    FROM worded, range(1, 4) AS sizes (size)),
f AS (
    SELECT lang, phrase, size, count(*) AS a, string_split(phrase, ' ') AS w
    FROM runs GROUP BY lang, phrase, size HAVING count(*) >= 10),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM worded GROUP BY lang),
nested AS (
    SELECT lang, unnest([w[1] || ' ' || w[2], w[2] || ' ' || w[3]]) AS phrase, a
    FROM f WHERE size = 3),
cuts AS (
    SELECT f.*, unnest(range(1, size)) AS k FROM f
    WHERE NOT EXISTS (
        FROM nested x WHERE x.lang = f.lang AND x.phrase = f.phrase AND 100 * x.a >= 50 * f.a)),
scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r,
           (1000000::HUGEINT * c.a * c.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c
    JOIN f head ON head.lang = c.lang AND head.phrase = array_to_string(c.w[:c.k], ' ')
    JOIN f tail ON tail.lang = c.lang AND tail.phrase = array_to_string(c.w[c.k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

# DuckDB has no CRC-32 function, so compute it by bitwise polynomial division, LSB first per byte.
_CRC32_OF_WORD = f"""xor({0xFFFFFFFF}, list_reduce(
    [get_bit(encode(word)::BIT, xor(place, 7)::INT)::BIGINT for place in range(bit_length(word))],
    lambda rest, digit: xor(rest >> 1, (xor(rest, digit) & 1) * {0xEDB88320}),
    {0xFFFFFFFF}))"""

IMPORTANCE_SAMPLE = rf"""
WITH texts AS (
    SELECT doc_id, text, false AS wanted FROM documents
    UNION ALL SELECT NULL, text, true FROM benchmark),
words AS (
    SELECT doc_id, wanted,
           unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts),
hashed AS (SELECT word, {_CRC32_OF_WORD} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)),
features AS (FROM words JOIN hashed USING (word)),
counts AS (
    SELECT bucket, count_if(NOT wanted)::DOUBLE AS s, count_if(wanted)::DOUBLE AS t
    FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id),
scored AS (
    SELECT * EXCLUDE (h), weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score,
           row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
           count_if(n_features >= 20) OVER () // 10 AS drawn
    FROM weighed)
SELECT doc_id, n_features, weight, score, IF(place <= drawn, place, NULL) AS rank FROM scored
"""
