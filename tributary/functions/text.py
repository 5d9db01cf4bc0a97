"""Column expressions for splitting and normalising text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: ASCII tab through carriage return, space,
# digits and ASCII punctuation, except '-' and '|' which stay inside words.
DELIMITER_CLASS = r"[\x09-\x0D\x20-\x2C\x2E-\x40\x5B-\x60\x7B\x7D\x7E]"
DELIMITER_RUN = DELIMITER_CLASS + "+"

# Sentences: a run that starts at a non-blank, non-terminal character, runs to
# the next terminal mark or newline, and keeps its trailing terminal marks.
SENTENCE_PATTERN = r"[^.!?\s][^.!?\n]*[.!?]*"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# The same, allowing blanks around it.
PADDED_DECIMAL = r"^[ \t]*" + DECIMAL_PATTERN + r"[ \t]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the non-empty pieces of ``line`` between delimiter runs (null for a null line)."""
    return F.filter(F.split(_col(line), DELIMITER_RUN, -1), lambda t: t != F.lit(""))


def tokens_keep_empty(line: Column | str) -> Column:
    """Pieces as the classic regex splitter returns them.

    Keeps a piece if it is non-empty, or if it is the first piece and the line
    is not made wholly of delimiters; so ``" a"`` gives ``["", "a"]`` and an
    empty line gives ``[""]``.
    """
    line = _col(line)
    only_delims = line.rlike("^" + DELIMITER_RUN + "$")
    return F.filter(
        F.split(line, DELIMITER_RUN, -1),
        lambda t, i: (t != F.lit("")) | ((i == F.lit(0)) & ~only_delims),
    )


def normalized_stop_word(word: Column | str) -> Column:
    """A stop-word entry as it is compared: lower-cased, trimmed of white space."""
    return F.lower(F.regexp_replace(_col(word), r"^\s+|\s+$", ""))


def sentences(text: Column | str) -> Column:
    """Array of the sentences of ``text`` (empty for null or blank text)."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 0), F.array().cast("array<string>"))


def is_decimal(field: Column | str) -> Column:
    """True when ``field`` is a decimal number, blanks around it allowed."""
    return F.coalesce(_col(field).rlike(PADDED_DECIMAL), F.lit(False))


def decimal_value(field: Column | str) -> Column:
    """The double value of a field that passed :func:`is_decimal`."""
    return F.regexp_replace(_col(field), r"^[ \t]+|[ \t]+$", "").cast("double")
