"""Top-n selection, ranking and distributed ordinal numbering.

None of these sorts a whole table in one task: global top-n is a
per-partition take-ordered followed by a merge of n rows per partition,
grouped top-n lets Spark cut each group to n rows before the shuffle, and
ordinals come from range buckets whose sizes are prefix-summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# With more bounds than this, a CASE tree takes long to plan and grows too large to compile.
MAX_CASE_BOUNDS = 100


def top_n(counts: DataFrame, n: int, value: str = "count", key: str = "word") -> DataFrame:
    """The ``n`` rows with the largest ``value``; ties go to the smaller ``key``.

    Returns ``rank INT`` (1..n) plus the input columns.  Planned as
    TakeOrderedAndProject, so each partition keeps n rows and only those are
    merged.
    """
    leaders = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())).cast("int")
    return leaders.select(rank.alias("rank"), *counts.columns)


def top_n_per_group(
    counts: DataFrame, group: str | Sequence[str], n: int, value: str = "count", key: str = "word"
) -> DataFrame:
    """The ``n`` leading rows of every group, ranked 1..n.

    The rank filter lets Spark insert a partial window-group limit before the
    shuffle by group, so even a group holding a third of all rows reaches its
    final task as at most n rows per upstream partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(*groups, "rank", *[c for c in counts.columns if c not in groups])


def report_line(leaders: DataFrame, label: str = "top-words", key: str = "word", value: str = "count") -> DataFrame:
    """One row ``report`` rendering ranked leaders as ``label = [ (w , c) , ... ]``.

    ``leaders`` must hold a ``rank`` column and few rows (a top-n result).
    An empty input renders as ``label = [ ]``.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(key).alias("k"), F.col(value).alias("v"))))
    rendered = F.transform(pairs, lambda p: F.concat(F.lit("("), p["k"], F.lit(" , "), p["v"].cast("string"), F.lit(")")))
    return leaders.agg(
        F.when(F.size(pairs) == 0, F.lit(f"{label} = [ ]"))
        .otherwise(F.concat(F.lit(f"{label} = [ "), F.array_join(rendered, " , "), F.lit(" ]")))
        .alias("report"),
        F.size(pairs).cast("int").alias("n_words"),
    )


def range_bucket(value: Column, bounds: Sequence) -> Column:
    """Index of the range of ``value`` among sorted ``bounds`` (a balanced CASE tree).

    Bucket i holds values v with bounds[i-1] < v <= bounds[i]; the expression
    is non-decreasing in ``value`` and costs O(log len(bounds)) comparisons.
    """
    bounds = sorted(set(bounds))

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(bounds)).cast("int")


def quantile_bounds(df: DataFrame, column: str, n_buckets: int, relative_error: float = 0.001) -> list:
    """``n_buckets - 1`` approximate quantiles of ``column`` (a list of that size on the driver).

    The error is a quarter of a range at most, so no range is twice as large as planned.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    return [b for b in df.stat.approxQuantile(column, probs, min(relative_error, 0.25 / n_buckets)) if b is not None]


def by_range(df: DataFrame, column: str, bounds: Sequence) -> DataFrame:
    """``df`` with the range of ``column`` among ``bounds`` as ``_range``, each range in a partition of its own.

    Rows without a value are in the first range.  Spark knows that equal
    ``_range`` means the same partition, so grouping, windows and joins by
    ``_range`` and further columns need no other shuffle.
    """
    bounds = sorted(set(bounds))
    value = F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))
    if len(bounds) <= MAX_CASE_BOUNDS:
        ranged = df.withColumn("_range", range_bucket(value, bounds))
    else:
        splits = [float("-inf"), *bounds, float("inf")]
        found = Bucketizer(splits=splits, inputCol="_value", outputCol="_found").transform(df.withColumn("_value", value))
        ranged = found.select(*df.columns, F.coalesce(F.col("_found").cast("int"), F.lit(0)).alias("_range"))
    return ranged.repartitionById(len(bounds) + 1, F.col("_range"))


def running_count(ranged: DataFrame, key: str, order: Sequence[str], bounds: Sequence, out: str = "count") -> DataFrame:
    """Number of rows with the same ``key`` up to and including each row, in ``order``.

    ``ranged`` comes from :func:`by_range` with the same ``bounds`` and the
    first column of ``order``, which must be unique per key.  Rows are numbered
    where they are, per key and range; only the number of rows of each key and
    range is shuffled, to be summed over the earlier ranges and added.  A hot
    key is thus spread over as many tasks as there are ranges.
    """
    place = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order))
    sizes = ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(key, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = ranged.withColumn("_place", place).join(before.repartitionById(len(set(bounds)) + 1, F.col("_range")), [key, "_range"])
    return joined.select(*[c for c in ranged.columns if c != "_range"], (F.col("_before") + F.col("_place")).alias(out))


def ordinal(df: DataFrame, order: str, bounds: Sequence, out: str = "ordinal") -> DataFrame:
    """0-based position of every row of ``df`` in ascending ``order`` (unique values).

    The distributed equivalent of a global ``row_number``: no single task sees
    the whole table, only one range of ``order`` at a time.
    """
    numbered = running_count(by_range(df.withColumn("_all", F.lit(0)), order, bounds), "_all", [order], bounds, out="_pos")
    return numbered.select(*df.columns, (F.col("_pos") - 1).alias(out))
