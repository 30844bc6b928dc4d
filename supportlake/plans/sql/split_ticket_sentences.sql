-- DuckDB's regex engine has no look-behind: mark each break after . ! ? with chr(1), then split on it.
-- The character class is Unicode White_Space plus U+001C..U+001F.
WITH s AS (
  SELECT tweet_id,
         string_split(regexp_replace(text, '([.!?])[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '\1' || chr(1), 'g'), chr(1)) AS parts
  FROM silver_tickets WHERE text IS NOT NULL),
p AS (
  SELECT tweet_id,
         list_filter(list_transform(parts, lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS sents
  FROM s)
SELECT tweet_id, CAST(generate_subscripts(sents, 1) - 1 AS INTEGER) AS sentence_no, unnest(sents) AS sentence
FROM p
