-- Each document's counts, the default quality rules that it breaks, and the verdict.
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), flagged AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS in_repeat
    FROM (
        SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS opens_repeat FROM phrases
    )
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'a and are as be by for from have in is it of on that the this to was with '
        || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
        || 'au avec dans de du en est et la le les par pour que qui sur un une '
        || 'al con del el es las lo los no para por se una y', ' '
    )) AS listed (word)
), by_word AS (
    SELECT
        doc_id,
        sum(length(word)) AS chars,
        count(*) FILTER (in_repeat) AS repeated,
        count(*) FILTER (word IN (FROM stop_words)) AS stopping,
        count(*) FILTER (regexp_matches(word, '\pL')) AS lettered
    FROM flagged
    GROUP BY doc_id
), counts AS (
    SELECT
        *,
        len(words) AS n_words,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•‣◦]')]) AS bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS ellipses
    FROM split
    LEFT JOIN by_word USING (doc_id)
), judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(n_words < 50, 'too_short', NULL),
            if(2 * repeated > n_words, 'repeated_phrases', NULL),
            if(chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(50 * stopping < n_words, 'few_stop_words', NULL),
            if(10 * lettered < 7 * n_words, 'few_letters', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(10 * bullets > 9 * len(lines), 'bullet_lines', NULL),
            if(10 * ellipses > 3 * len(lines), 'ellipsis_lines', NULL)
        ) AS broken_rules
    FROM counts
)
SELECT
    doc_id, n_words, coalesce(chars, 0)::BIGINT AS word_chars, n_symbols, n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
