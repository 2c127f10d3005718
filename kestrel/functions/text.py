"""Column expressions for text: tokenising with Java ``String.split`` semantics, trimming,
ASCII lower-casing and hashtag extraction.  All are built-in Spark expressions, so they run in
whole-stage generated code with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns of the two tokenising modes: a single literal space, or a run of
# characters outside [A-Za-z0-9_] (ASCII-only, so accented letters split words).
SPACE_PATTERN = " "
NONWORD_PATTERN = "[^A-Za-z0-9_]+"

TOKEN_PATTERNS = {"space": SPACE_PATTERN, "nonword": NONWORD_PATTERN}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def ascii_lower(col: Column) -> Column:
    """Map A-Z to a-z and leave every other character alone."""
    return F.translate(col, _UPPER, _LOWER)


def java_split(col: Column, pattern: str) -> Column:
    """Split like Java's ``String.split(pattern)``.

    Leading and inner empty tokens stay, trailing empty tokens go, an empty string gives one
    empty token and a string made only of delimiters gives none.  Spark's ``split`` keeps
    trailing empties, so the tokens are cut after the last one that isn't empty, which takes
    linear time however long a run of delimiters is.
    """
    tokens = F.split(col, pattern, -1)
    trailing = F.array_position(F.transform(F.reverse(tokens), lambda token: token != ""), True) - 1
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trailing < 0, F.array().cast("array<string>"))
        .otherwise(F.slice(tokens, F.lit(1), (F.size(tokens) - trailing).cast("int")))
    )


def hashtag_tokens(text: Column) -> Column:
    """Space-separated tokens of ``text`` that start with ``#``, kept exactly as written."""
    return F.filter(F.split(text, " ", -1), lambda token: token.startswith("#"))
