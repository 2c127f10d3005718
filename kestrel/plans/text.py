"""Jobs over the prose corpus and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text as ops
from kestrel.sources.loaders import distinct_stop_words
from kestrel.sources.tables import read_table


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def stop_words_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def read_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as ``(line_no, line)``, unchanged."""
    return lines_table(spark, tables_dir).select("line_no", "line")


READ_BOOK_LINES_SQL = "SELECT line_no, line FROM book_lines"


def load_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list as a set of exact strings."""
    return distinct_stop_words(stop_words_table(spark, tables_dir))


LOAD_STOP_WORDS_SQL = "SELECT DISTINCT word FROM stop_words"


def tokenize_words(spark: SparkSession, tables_dir: str, mode: str = "space", lowercase: bool = False) -> DataFrame:
    """``(line_no, word)`` tokens of every line."""
    return ops.tokenize(lines_table(spark, tables_dir), mode, lowercase)


# DuckDB spelling of the Java-style split: strip the trailing delimiter run, then split.
# A line made only of delimiters gives no tokens; an empty line gives one empty token.
def _tokens_sql(pattern: str, lower: bool) -> str:
    word = "lower(w)" if lower else "w"
    return f"""
SELECT line_no, {word} AS word FROM (
  SELECT line_no, unnest(CASE
      WHEN line <> '' AND regexp_replace(line, '(?:{pattern})+$', '') = '' THEN []::VARCHAR[]
      ELSE regexp_split_to_array(regexp_replace(line, '(?:{pattern})+$', ''), '{pattern}') END) AS w
  FROM book_lines)
"""


TOKENS_SPACE_SQL = _tokens_sql(" ", False)
TOKENS_NONWORD_SQL = _tokens_sql("[^A-Za-z0-9_]+", False)
TOKENS_NONWORD_LOWER_SQL = _tokens_sql("[^A-Za-z0-9_]+", True)


def word_count_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_raw(lines_table(spark, tables_dir))


WORD_COUNT_RAW_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SPACE_SQL}) GROUP BY word"


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_normalized(lines_table(spark, tables_dir))


WORD_COUNT_NORMALIZED_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_NONWORD_LOWER_SQL}) GROUP BY word"


def word_count_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_sorted(lines_table(spark, tables_dir))


WORD_COUNT_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY n, word) AS position, word, n FROM ({WORD_COUNT_NORMALIZED_SQL})
"""


def stopword_filtered_words(spark: SparkSession, tables_dir: str, match: str = "substring") -> DataFrame:
    return ops.stopword_filtered_words(lines_table(spark, tables_dir), stop_words_table(spark, tables_dir), match)


STOPWORD_FILTERED_WORDS_SQL = f"""
SELECT line_no, word FROM ({TOKENS_NONWORD_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE contains(s.word, t.word))
"""


def word_count_without_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_without_stopwords(lines_table(spark, tables_dir), stop_words_table(spark, tables_dir))


WORD_COUNT_WITHOUT_STOPWORDS_SQL = f"""
WITH kept AS ({STOPWORD_FILTERED_WORDS_SQL}),
counts AS (SELECT lower(word) AS word, count(*) AS n FROM kept GROUP BY lower(word))
SELECT row_number() OVER (ORDER BY n, word) AS position, word, n FROM counts
"""


def chapter_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that set each chapter of the corpus apart, as a guide to what it is about."""
    return ops.chapter_keywords(lines_table(spark, tables_dir), k)


CHAPTER_KEYWORDS_SQL = f"""
WITH l AS (SELECT line_no, regexp_full_match(line, '{ops.HEADING}') AS heading FROM book_lines),
c AS (SELECT line_no, heading, CAST(sum(CAST(heading AS INTEGER)) OVER (ORDER BY line_no) AS BIGINT) AS chapter FROM l),
n AS (
  SELECT chapter, word, count(*) AS n FROM ({TOKENS_NONWORD_LOWER_SQL}) JOIN c USING (line_no)
  WHERE NOT heading AND word <> '' GROUP BY ALL
),
d AS (SELECT word, count(*) AS df FROM n GROUP BY word),
s AS (
  SELECT chapter, word, n, round(n * ln(((SELECT count(DISTINCT chapter) FROM n) + 1) / (df + 1)), 6) AS score
  FROM n JOIN d USING (word)
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY chapter ORDER BY score DESC, word) AS INTEGER) AS rank FROM s WHERE score > 0)
SELECT chapter, rank, word, n, score FROM r WHERE rank <= {{k}}
"""
