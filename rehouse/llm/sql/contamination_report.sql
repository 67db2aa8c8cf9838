-- DuckDB: the words of each document that lie in a window of a benchmark item. It does not state the longest match.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
), placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), followed AS (
    SELECT *,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), windows AS (
    SELECT id, ahead, len(ahead) AS size FROM followed WHERE is_item AND len(ahead) = least(n, 10)
), occurrences AS (
    SELECT doc.id, windows.id AS item_id, unnest(range(place, place + windows.size)) AS place
    FROM followed doc, (SELECT DISTINCT size FROM windows) sizes, windows
    WHERE NOT is_item AND windows.size = sizes.size AND doc.ahead[:sizes.size] = windows.ahead
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
