-- The words of each document that lie in a window of a benchmark item: 13 words, or all of a shorter item.
WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT is_item, id, width,
           unnest(range(len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded
    JOIN (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0)
      ON NOT is_item OR width = least(len(words), 13)
),
hits AS (
    SELECT passage.id, item.id::VARCHAR AS item_id,
           unnest(range(passage.first_word, passage.first_word + passage.width)) AS word
    FROM windows AS passage
    JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT passage.is_item
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded
LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
