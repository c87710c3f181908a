WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]', '', 'g'), '[0-9]', '0', 'g')
               AS normalised
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
          FROM docs)
    WHERE n_words > 0
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           sum(n_words) FILTER (frequent) AS n_removed_words
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised)
                    > greatest(5, least(100,
                        0.005 * count(DISTINCT content) OVER (PARTITION BY source)))
                    AS frequent
          FROM lines)
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER ahead AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
         range(8) AS steps(step)
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.3::DOUBLE * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM measures
