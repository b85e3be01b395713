-- The counts behind the quality rules, and the base verdict.
WITH cut AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
),
repeated AS (
    SELECT row_no, place
    FROM (
        SELECT row_no, unnest(range(1, len(words) - 1)) AS place, unnest(words[:-3]) AS one,
            unnest(words[2:-2]) AS two, unnest(words[3:]) AS three
        FROM cut
        WHERE len(words) >= 3
    )
    QUALIFY count(*) OVER (PARTITION BY row_no, one, two, three) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, place + unnest([0, 1, 2]) AS word_no FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (row_no)
