"""Parsers for headerless CSV and sparse 'label index:value' lines.

Each parser returns the full input with a ``reason`` column (null for a valid
line) plus the parsed columns, so callers can split it into parsed rows and a
quarantine of bad lines with their ``line_id``.  Parsing is column
expressions only: a split, regex checks and casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import DECIMAL_PATTERN, decimal_value, is_decimal

N_NAMED_FEATURES = 11
N_LABELED_FEATURES = 8
LIBSVM_WIDTH = 30


def _all_decimal(parts: Column, start: int, length: int) -> Column:
    return F.forall(F.slice(parts, start, length), lambda x: is_decimal(x))


def _values(parts: Column, start: int, length: int) -> Column:
    return F.transform(F.slice(parts, start, length), lambda x: decimal_value(x))


def _strip_quotes(title: Column) -> Column:
    quoted = title.startswith('"') & title.endswith('"') & (F.length(title) >= 2)
    return F.when(quoted, title.substr(F.lit(2), F.length(title) - 2)).otherwise(title)


def named_points(lines: DataFrame, keep_quotes: bool = False, with_text: bool = False) -> DataFrame:
    """``line_id, title, features, reason`` for title-plus-11-numbers lines.

    ``with_text`` adds ``numbers``, the numbers as written but for blanks around them.

    Commas split fields without honouring quotes, so a comma inside a title
    makes the line invalid.  One pair of enclosing double quotes is removed
    unless ``keep_quotes``.
    """
    parts = F.split(F.coalesce("line", F.lit("")), ",", -1)
    staged = lines.select("line_id", parts.alias("_parts")).withColumn("_title", F.col("_parts")[0])
    n = N_NAMED_FEATURES
    reason = (
        F.when(F.size("_parts") != n + 1, F.lit("field_count"))
        .when(~_all_decimal(F.col("_parts"), 2, n), F.lit("bad_number"))
    )
    return staged.select(
        "line_id",
        (F.col("_title") if keep_quotes else _strip_quotes(F.col("_title"))).alias("title"),
        F.when(reason.isNull(), _values(F.col("_parts"), 2, n)).alias("features"),
        reason.alias("reason"),
        *([F.transform(F.slice("_parts", 2, n), lambda x: F.btrim(x, F.lit(" \t"))).alias("numbers")] if with_text else []),
    )


def labeled_points(lines: DataFrame) -> DataFrame:
    """``line_id, label, features, reason`` for 'train' rows: 8 numbers then a 0/1 label."""
    parts = F.split(F.coalesce("line", F.lit("")), ",", -1)
    n = N_LABELED_FEATURES
    staged = lines.where(F.col("dataset") == "train").select("line_id", parts.alias("_parts"))
    label_field = F.get(F.col("_parts"), n)
    label_ok = is_decimal(label_field)
    reason = (
        F.when(F.size("_parts") != n + 1, F.lit("field_count"))
        .when(~_all_decimal(F.col("_parts"), 1, n), F.lit("bad_number"))
        .when(~label_ok, F.lit("bad_label"))
        .when(~decimal_value(label_field).isin(0.0, 1.0), F.lit("bad_label"))
    )
    return staged.select(
        "line_id",
        F.when(reason.isNull(), decimal_value(label_field)).alias("label"),
        F.when(reason.isNull(), _values(F.col("_parts"), 1, n)).alias("features"),
        reason.alias("reason"),
    )


def feature_points(lines: DataFrame) -> DataFrame:
    """``line_id, features, reason`` for 'score' rows: 9 fields, the last never parsed."""
    parts = F.split(F.coalesce("line", F.lit("")), ",", -1)
    n = N_LABELED_FEATURES
    staged = lines.where(F.col("dataset") == "score").select("line_id", parts.alias("_parts"))
    reason = (
        F.when(F.size("_parts") != n + 1, F.lit("field_count"))
        .when(~_all_decimal(F.col("_parts"), 1, n), F.lit("bad_number"))
    )
    return staged.select(
        "line_id",
        F.when(reason.isNull(), _values(F.col("_parts"), 1, n)).alias("features"),
        reason.alias("reason"),
        F.get(F.col("_parts"), n).alias("last_field"),
    )


_LIBSVM_ITEM = r"^0*[0-9]{1,10}:" + DECIMAL_PATTERN + "$"


def libsvm_points(lines: DataFrame) -> DataFrame:
    """``line_id, label, indices, values, reason`` for 'label index:value ...' lines.

    Items are split at runs of white space; indices are 1-based in the text,
    positive and strictly increasing, and are returned 0-based.  The largest
    one is 2^31, whose 0-based form is the last that fits an INT.
    """
    items = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    staged = lines.select("line_id", items.alias("_items")).withColumn(
        "_pairs", F.slice("_items", 2, 1 << 30)
    )
    idx = F.transform("_pairs", lambda p: F.get(F.split(p, ":"), 0).cast("long"))
    vals = F.transform("_pairs", lambda p: F.get(F.split(p, ":"), 1).cast("double"))
    well_formed = F.forall("_pairs", lambda p: p.rlike(_LIBSVM_ITEM))
    staged = staged.withColumn("_ok", well_formed).withColumn("_idx", F.when(F.col("_ok"), idx))
    increasing = F.when(F.size("_idx") < 2, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(2), F.size("_idx")), lambda k: F.element_at("_idx", k) > F.element_at("_idx", k - 1))
    )
    reason = (
        F.when(~F.col("_items")[0].rlike("^" + DECIMAL_PATTERN + "$"), F.lit("bad_label"))
        .when(~F.col("_ok"), F.lit("bad_item"))
        .when(~F.forall("_idx", lambda i: i.between(1, 2**31)), F.lit("bad_index"))
        .when(~increasing, F.lit("unordered_index"))
    )
    return staged.select(
        "line_id",
        F.when(reason.isNull(), F.col("_items")[0].cast("double")).alias("label"),
        F.when(reason.isNull(), F.transform("_idx", lambda i: (i - 1).try_cast("int"))).alias("indices"),
        F.when(reason.isNull(), vals).alias("values"),
        reason.alias("reason"),
    )


def dense_from_sparse(indices: Column, values: Column, width: int) -> Column:
    """Dense ``array<double>`` of ``width`` from 0-based ``indices`` and ``values``."""
    lookup = F.map_from_arrays(indices, values)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.coalesce(F.try_element_at(lookup, k), F.lit(0.0)))


def valid(parsed: DataFrame) -> DataFrame:
    """Parsed rows of valid lines, without the ``reason`` column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def quarantine(parsed: DataFrame) -> DataFrame:
    """``line_id, reason`` of invalid lines."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "reason")
