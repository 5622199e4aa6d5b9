"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ngrams_sql(size: int) -> str:
    """Build SQL for each word, its position (`place`) and the n-gram starting there (`phrase`, null if incomplete)."""
    return f"""
    SELECT *, if(count(*) OVER ahead = {size}, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents))
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)"""


def _ngram_coverage_sql(size: int, condition: str) -> str:
    """Build SQL that flags each word as `covered` if it is part of an n-gram that satisfies `condition`."""
    return f"""
    SELECT *, bool_or(meets) OVER (PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING) AS covered
    FROM (SELECT doc_id, word, place, phrase IS NOT NULL AND {condition} AS meets FROM ({_ngrams_sql(size)}))"""


KEPT_WORDS_SQL = f"""
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) AS kept_sha256
FROM documents LEFT JOIN ({_ngram_coverage_sql(20, "row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1")})
     USING (doc_id)
GROUP BY doc_id"""

QUALITY_COUNTS_SQL = rf"""
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - list_unique(lines)::BIGINT AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM (SELECT *, {_WORDS_SQL} AS words,
             [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
                 AS lines
      FROM documents)
LEFT JOIN (SELECT doc_id, count(*) FILTER (covered) AS repeated
           FROM ({_ngram_coverage_sql(8, "count(*) OVER (PARTITION BY doc_id, phrase) > 1")}) GROUP BY doc_id) USING (doc_id)"""
