"""Brute-force reference implementations of three corpus reports in DuckDB SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next_word, len(words) AS n_words FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM placed WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM placed QUALIFY len(run) = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, md5(body) AS content, line, len(regexp_extract_all(line, {_WORD_PATTERN})) AS line_words,
           regexp_replace(array_to_string(regexp_extract_all(lower(line), {_WORD_PATTERN}), ' '), '[0-9]+', '0', 'g') AS plain
    FROM (SELECT doc_id, host, body, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE line_words > 0
), recurring AS (
    SELECT host, plain, count(DISTINCT content) AS holders, holders / host_size AS share, min(content) AS earliest
    FROM lines JOIN (SELECT host, count(DISTINCT body) AS host_size FROM texts GROUP BY host) USING (host)
    GROUP BY host, plain, host_size
    HAVING holders > 4
), shingled AS (
    SELECT md5(body) AS content, strlen(body) AS size,
           list_distinct([pair[1] || ' ' || coalesce(pair[2], '') FOR pair IN list_zip(words, words[2:])]) AS pairs
    FROM (SELECT DISTINCT body, words FROM texts)
), copied AS (
    SELECT host, plain, count(*) AS copies
    FROM (SELECT DISTINCT host, plain, content FROM lines) AS held JOIN recurring USING (host, plain)
    JOIN shingled AS one ON one.content = held.content JOIN shingled AS other ON other.content = earliest
    WHERE share <= 0.01 AND held.content <> earliest
      AND 100 * least(one.size, other.size) >= 80 * greatest(one.size, other.size)
      AND 100 * len(list_intersect(one.pairs, other.pairs)) >= 80 * len(list_distinct(one.pairs || other.pairs))
    GROUP BY host, plain
), boilerplate AS (
    SELECT host, plain, true AS goes
    FROM recurring LEFT JOIN copied USING (host, plain)
    WHERE holders - coalesce(copies, 0) > 4
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled, count(goes) AS lines_gone,
           sum(line_words) FILTER (goes)::BIGINT AS words_gone
    FROM lines LEFT JOIN boilerplate USING (host, plain) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(doubled, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(words_gone, 0) >= greatest(20, n_words / 2) AS kept,
       coalesce(lines_gone, 0) AS n_removed_lines, coalesce(words_gone, 0) AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""
