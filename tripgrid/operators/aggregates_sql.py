r"""DuckDB SQL that states the word count (test oracle)."""

from __future__ import annotations

# Exact counts of tokens split on runs of ASCII white space.
WORD_COUNTS_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS word_count FROM w WHERE word <> '' GROUP BY word
"""
