"""DuckDB reference queries for `loadwright.plans.text`."""

WORD_COUNTS = r"""
SELECT word, count(*) AS count, word || ': ' || count(*) AS line
FROM (SELECT unnest(regexp_split_to_array(text, '[^\pL\pN_'']+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""
