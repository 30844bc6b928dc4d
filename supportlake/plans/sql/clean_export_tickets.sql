-- An id casts when, inside optional white space, it is an optional minus, digits and an optional
-- point followed only by zeros, within signed 64-bit range.
WITH c AS (
  SELECT regexp_extract(tweet_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(-?[0-9]+)(\.0*)?[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$', 1) AS digits,
         author_id, text, created_at
  FROM tweet_export
  WHERE tweet_id IS NOT NULL AND author_id IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL)
SELECT TRY_CAST(digits AS BIGINT) AS tweet_id, author_id, text, created_at
FROM c
WHERE digits <> '' AND TRY_CAST(digits AS BIGINT) IS NOT NULL
