"""Brute-force DuckDB reference queries that validate the SQL-expressible corpus job outputs on small tables."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

SECRET_COUNTS = """
    SELECT doc_id,
        len(list_filter(
            regexp_extract_all(
                text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
            lambda found: length(found) >= 12)) AS n_assign,
        len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 18)) AS n_access,
        len(list_filter(regexp_extract_all(text, '[0-9a-f]+'), lambda found: length(found) >= 16)) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM documents),
    items AS (
        SELECT item_id, words, least(len(words), 10) AS n
        FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM benchmark)
        WHERE len(words) > 0),
    wanted AS (
        SELECT item_id, array_to_string(words[i:i + n - 1], ' ') AS stretch
        FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items)),
    present AS (
        SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS i,
            unnest(list_transform(range(1, len(words) - n + 2), lambda k: array_to_string(words[k:k + n - 1], ' ')))
                AS stretch
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items)) AS n FROM texts)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(i, i + n)) AS place FROM present JOIN wanted USING (stretch))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

TEXT_MEASURES = f"""
    WITH texts AS (
        SELECT doc_id, text, regexp_extract_all(text, {_WORD}) AS words,
            list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
    stretches AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS i,
            unnest(list_transform(range(1, len(words) - 3), lambda k: array_to_string(words[k:k + 4], ' '))) AS stretch
        FROM texts),
    repeated AS (SELECT doc_id, i FROM stretches QUALIFY count(*) OVER (PARTITION BY doc_id, stretch) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS places
        FROM (SELECT doc_id, unnest(range(i, i + 5)) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest(list_transform(
                range(1, greatest(len(words) - 1, 2)), lambda k: array_to_string(words[k:k + 2], ' ')))
                AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n + b.n - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""
