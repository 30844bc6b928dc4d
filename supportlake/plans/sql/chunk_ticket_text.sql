-- Sentences as in split_ticket_sentences; windows of three starting every second sentence, tail kept.
WITH s AS (
  SELECT tweet_id,
         string_split(regexp_replace(text, '([.!?])[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '\1' || chr(1), 'g'), chr(1)) AS parts
  FROM silver_tickets WHERE text IS NOT NULL),
p AS (
  SELECT tweet_id,
         list_filter(list_transform(parts, lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS sents
  FROM s),
c AS (
  SELECT tweet_id, list_transform(range(0, len(sents), 2), lambda i: array_to_string(list_slice(sents, i + 1, i + 3), ' ')) AS chunks
  FROM p)
SELECT tweet_id, CAST(generate_subscripts(chunks, 1) - 1 AS INTEGER) AS chunk_no, unnest(chunks) AS text
FROM c
