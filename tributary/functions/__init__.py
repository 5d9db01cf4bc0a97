"""Reusable column expressions."""
from tributary.functions.text import (
    DELIMITER_RUN,
    SENTENCE_PATTERN,
    decimal_value,
    is_decimal,
    normalized_stop_word,
    sentences,
    tokens,
    tokens_keep_empty,
)

__all__ = [
    "DELIMITER_RUN",
    "SENTENCE_PATTERN",
    "decimal_value",
    "is_decimal",
    "normalized_stop_word",
    "sentences",
    "tokens",
    "tokens_keep_empty",
]
