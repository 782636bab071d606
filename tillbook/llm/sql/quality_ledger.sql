WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, text FROM documents)
), windows AS (
    SELECT entry, unnest(range(1, len(words) - 1)) AS first_word,
           unnest(words[:-3]) AS one, unnest(words[2:-2]) AS two, unnest(words[3:]) AS three
    FROM split WHERE len(words) > 3
), repeated AS (
    SELECT entry, count(DISTINCT first_word + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY entry, one, two, three) > 1),
         range(3) AS steps(step)
    GROUP BY entry
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
           len([1 FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipsis_lines,
           len([1 FOR line IN lines
                  IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines
    FROM split LEFT JOIN repeated USING (entry)
), judged AS (
    SELECT *,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::INT
           + 4 * (100 * n_symbols > 10 * n_words)::INT
           + 8 * (word_chars NOT BETWEEN 2 * n_words AND 12 * n_words)::INT
           + 16 * (100 * n_letterless_words > 30 * n_words)::INT
           + 32 * (100 * n_capitals > 40 * word_chars)::INT
           + 64 * (100 * n_dup_lines > 30 * n_lines)::INT
           + 128 * (100 * n_ellipsis_lines > 30 * n_lines)::INT
           + 256 * (100 * n_bullet_lines > 90 * n_lines)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 > 0 AS base_failed,
       failures % 64 = 0 AND bit_count(failures) <= 1 AS kept,
       n_lines, n_capitals, n_letterless_words, n_ellipsis_lines, n_bullet_lines, failures,
       'standard-1' AS policy
FROM judged
