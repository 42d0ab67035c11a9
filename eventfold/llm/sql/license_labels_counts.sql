WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward, '') AS four
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), named AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM ahead
    JOIN (VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
                 ('cc by ', 'cc-by'), ('mit license ', 'mit')) AS families(phrase, label)
      ON starts_with(four, phrase)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN named USING (doc_id)
