"""Reference implementations of some corpus queries in DuckDB SQL, over the same tables.

These use brute-force comparisons, so they are only suitable for small tables.
"""

# Each byte is represented as a pair of hex digits.
REMOVED_REPEATS = r"""
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(digits, '..') AS pairs FROM texts)
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS content
    FROM bytes
),
judged AS (
    SELECT doc_id, place, byte, strlen(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
    FROM windows
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (along ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS is_removed,
        coalesce(bool_or(is_repeat) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS follows_removed
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND NOT follows_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

JACCARD_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))])
            AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 90 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1 AND f >= 30),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM candidates),
scored AS (
    SELECT cuts.lang, phrase, cuts.f AS a, head.f AS l, tail.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase AND 100 * longer.f >= 80 * a
      AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
"""
