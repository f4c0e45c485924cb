WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
  ) AS words
  FROM texts
), widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), listed AS (
  SELECT is_item, id, width,
    [array_to_string(words[place : place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)] AS passages
  FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), passages AS (
  SELECT is_item, id, width, unnest(passages) AS passage, generate_subscripts(passages, 1) AS place FROM listed
), hits AS (
  SELECT found.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.width)) AS place
  FROM passages found JOIN passages item ON found.passage = item.passage WHERE item.is_item AND NOT found.is_item
), counted AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * counted.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN counted ON counted.doc_id = id WHERE NOT is_item
