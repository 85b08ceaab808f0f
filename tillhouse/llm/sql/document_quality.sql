-- The counts of each text, and the quality rules that it fails.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
phrases AS (
    SELECT place, first, string_agg(word, ' ') OVER eight AS phrase
    FROM (SELECT place, generate_subscripts(words, 1) AS first, unnest(words) AS word FROM texts)
    WINDOW eight AS (PARTITION BY place ORDER BY first ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeated_windows AS (SELECT place, first FROM phrases QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1),
repeats AS (SELECT place, count(DISTINCT first + step) AS n FROM repeated_windows, range(8) steps(step) GROUP BY place),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        length(regexp_replace(body, '\PL+', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([
            word FOR word IN words
            IF word IN (lower(word), upper(word), upper(word[1]) || lower(word[2:])) AND contains(
                ' a and are as at be by for from have in is it of on that the this to was with als auf das dem den der'
                || ' des die ein eine für ist mit nicht sich und von zu au dans de du en est et la le les pas pour que'
                || ' qui sur un une con del el es las lo los no para por se una y ',
                ' ' || lower(word) || ' '
            )
        ]) AS n_stop_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (place)
),
judged AS (
    SELECT *, list_filter([
        if(word_chars / nullif(n_words, 0) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
        if(n_symbols / nullif(n_words, 0) > 0.1, 'symbol_ratio', NULL),
        if(n_letters / nullif(word_chars, 0) < 0.6, 'letter_ratio', NULL),
        if(n_capitals / nullif(n_letters, 0) > 0.5, 'capital_ratio', NULL),
        if(n_stop_words / nullif(n_words, 0) < 0.03, 'stop_word_ratio', NULL),
        if(n_dup_lines / nullif(n_lines, 0) > 0.5, 'dup_line_ratio', NULL),
        if(n_bullet_lines / nullif(n_lines, 0) > 0.9, 'bullet_line_ratio', NULL),
        if(n_ellipsis_lines / nullif(n_lines, 0) > 0.3, 'ellipsis_line_ratio', NULL)
    ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND len(failed_rules) = 0 AS kept, failed_rules
FROM judged
