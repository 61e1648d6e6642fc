WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT number, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT number, place, word,
        coalesce(passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false)
            AS is_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY number ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT number, doc_id FROM docs) LEFT JOIN marked USING (number)
GROUP BY number, doc_id
