"""Parsing, clustering and classification jobs over an input folder.

Reads ``named_point_lines``, ``labeled_point_lines`` and ``libsvm_lines``.
Invalid lines are quarantined by the parsers in :mod:`tributary.sources.points`
and never reach a fit.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.hashing import hash_side
from tributary.functions.text import decimal_value, is_decimal
from tributary.operators import ml, svm_grid
from tributary.session import cached
from tributary.sources import points
from tributary.sources.tables import read_table
from tributary.sources.text_files import read_lines

FOREST_SEED = 12345
SPLIT_SEED = 7


def parse_named_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid title-plus-11-numbers lines as ``line_id, title, features``."""
    return points.valid(points.named_points(read_table(spark, base, "named_point_lines")))


def parse_labeled_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid training lines as ``line_id, label, features``."""
    return points.valid(points.labeled_points(read_table(spark, base, "labeled_point_lines")))


def parse_feature_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid scoring lines as ``line_id, features`` (the last field is never parsed)."""
    return points.valid(points.feature_points(read_table(spark, base, "labeled_point_lines"))).select("line_id", "features")


def parse_libsvm_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid sparse lines as ``line_id, label, indices (0-based), values``."""
    return points.valid(points.libsvm_points(read_table(spark, base, "libsvm_lines")))


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """``source, line_id, reason`` for every invalid line of the three point tables."""
    parts = [
        ("named_point_lines", points.named_points(read_table(spark, base, "named_point_lines"))),
        ("labeled_point_lines", points.labeled_points(read_table(spark, base, "labeled_point_lines"))),
        ("labeled_point_lines", points.feature_points(read_table(spark, base, "labeled_point_lines"))),
        ("libsvm_lines", points.libsvm_points(read_table(spark, base, "libsvm_lines"))),
    ]
    out = None
    for name, parsed in parts:
        q = points.quarantine(parsed).select(F.lit(name).alias("source"), "line_id", "reason")
        out = q if out is None else out.unionByName(q)
    return out


def train_test_split_by_key(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """``line_id, side``: a 70/30 split of valid training rows by md5 of the key."""
    return parse_labeled_points(spark, base).select("line_id", hash_side(seed, "line_id").alias("side"))


def _train(spark: SparkSession, base: str) -> DataFrame:
    return ml.with_vector(parse_labeled_points(spark, base), points.N_LABELED_FEATURES)


def _score(spark: SparkSession, base: str) -> DataFrame:
    return ml.with_vector(parse_feature_points(spark, base), points.N_LABELED_FEATURES)


def fit_forest(spark: SparkSession, base: str) -> RandomForestClassificationModel:
    """The 3-tree forest of all valid training lines."""
    with cached(_train(spark, base)) as train:
        return ml.fit_forest(train, seed=FOREST_SEED)


def random_forest_job(spark: SparkSession, base: str, vote: str = "hard") -> DataFrame:
    """Fit a 3-tree forest on the training lines; predict every scoring line.

    ``vote="hard"`` takes the majority of the trees' classes (ties to the
    lower class); ``vote="soft"`` averages the trees' leaf probabilities.
    """
    model = fit_forest(spark, base)
    score = _score(spark, base)
    voted = ml.hard_vote(model, score) if vote == "hard" else ml.soft_vote(model, score)
    return voted.select("line_id", "prediction", "features")


def write_quarantine(spark: SparkSession, base: str, output: str) -> None:
    """Write every invalid point line with its source table and reason as a Parquet table."""
    quarantined_lines(spark, base).write.parquet(output)


def write_predictions(predictions: DataFrame, output: str) -> None:
    """Write ``line_id, prediction`` (and any further columns) as a Parquet table."""
    predictions.write.parquet(output)


def naive_bayes_job_run(spark: SparkSession, base: str, output: str) -> None:
    """Fit naive Bayes and write every scoring line's prediction to ``output``."""
    write_predictions(naive_bayes_job(spark, base), output)


def linear_svm_job_run(spark: SparkSession, base: str, output: str) -> None:
    """Fit the linear SVM and write every scoring line's prediction and margin to ``output``."""
    write_predictions(linear_svm_job(spark, base), output)


def random_forest_job_run(
    spark: SparkSession, base: str, output: str, score_base: str | None = None, quarantine_output: str | None = None
) -> None:
    """Train on ``base``, score the lines of ``score_base`` (default ``base``), write text lines.

    Writes one ``(prediction,[f1,f2,...])`` line per valid scoring line to
    ``output`` and, when asked, the invalid lines of both inputs to
    ``quarantine_output``.
    """
    model = fit_forest(spark, base)
    scored = ml.hard_vote(model, _score(spark, score_base or base)).select("line_id", "prediction", "features")
    if quarantine_output is not None:
        bad = quarantined_lines(spark, base).where(F.col("source") == "labeled_point_lines")
        if score_base and score_base != base:
            bad = bad.unionByName(quarantined_lines(spark, score_base).where(F.col("source") == "labeled_point_lines"))
        bad.write.parquet(quarantine_output)
    _write_scored_lines(scored, output)


def _write_scored_lines(scored: DataFrame, output: str) -> None:
    """Write one ``(prediction,[f1,f2,...])`` text line per row."""
    line = F.concat(
        F.lit("("), F.col("prediction").cast("string"), F.lit(",["),
        F.array_join(F.transform("features", lambda x: x.cast("string")), ","), F.lit("])"),
    )
    scored.select(line.alias("value")).write.text(output)


def text_files_forest_job(spark: SparkSession, train_path: str, score_path: str, output: str, quarantine_output: str | None = None) -> None:
    """Train the forest on the text file ``train_path`` and write a ``(prediction,[f1,f2,...])`` line per valid line of ``score_path``.

    Invalid lines of both files are left out and, when asked, written to
    ``quarantine_output`` with their reason.
    """
    known = points.labeled_points(read_lines(spark, train_path).withColumn("dataset", F.lit("train")))
    new = points.feature_points(read_lines(spark, score_path).withColumn("dataset", F.lit("score")))
    if quarantine_output is not None:
        source = lambda path, parsed: points.quarantine(parsed).select(F.lit(path).alias("source"), "line_id", "reason")
        source(train_path, known).unionByName(source(score_path, new)).write.parquet(quarantine_output)
    with cached(ml.with_vector(points.valid(known), points.N_LABELED_FEATURES)) as train:
        model = ml.fit_forest(train, seed=FOREST_SEED)
    _write_scored_lines(ml.hard_vote(model, ml.with_vector(points.valid(new), points.N_LABELED_FEATURES)), output)


def forest_holdout_error(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Hold-out error of the forest on a 70/30 key-hash split of the training rows."""
    rows = _train(spark, base).withColumn("side", hash_side(seed, "line_id"))
    with cached(rows.where(F.col("side") == "train")) as train:
        model = ml.fit_forest(train, seed=FOREST_SEED)
    return ml.classification_error(ml.hard_vote(model, rows.where(F.col("side") == "test")))


def describe_forest(spark: SparkSession, base: str) -> DataFrame:
    """Depth, node count and split rules of each tree of the forest fitted on all training rows."""
    model = ml.fit_forest(_train(spark, base), seed=FOREST_SEED)
    return spark.createDataFrame(ml.describe_forest(model), "tree int, depth int, n_nodes int, rules string")


def libsvm_forest_job(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Hold-out error of a 3-class, depth-4 forest on the sparse points."""
    parsed = parse_libsvm_points(spark, base).where(F.col("label").isin(0.0, 1.0, 2.0))
    dense = parsed.select(
        "line_id", "label", points.dense_from_sparse(F.col("indices"), F.col("values"), points.LIBSVM_WIDTH).alias("features")
    )
    rows = ml.with_vector(dense, points.LIBSVM_WIDTH).withColumn("side", hash_side(seed, "line_id"))
    with cached(rows.where(F.col("side") == "train")) as train:
        model = ml.fit_forest(train, depth=4, seed=FOREST_SEED)
    return ml.classification_error(ml.hard_vote(model, rows.where(F.col("side") == "test")))


def naive_bayes_job(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes fitted on the training lines, predicting every scoring line."""
    scored = ml.naive_bayes(parse_labeled_points(spark, base), parse_feature_points(spark, base), points.N_LABELED_FEATURES)
    return scored.select("line_id", "prediction")


def linear_svm_job(spark: SparkSession, base: str, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Linear SVM fitted on the training lines; prediction and margin of every scoring line."""
    model = ml.fit_linear_svm(_train(spark, base), reg=reg, max_iter=max_iter)
    return ml.svm_margin(model, _score(spark, base)).select("line_id", "prediction", "margin")


def kernel_svm_job(spark: SparkSession, base: str, c: float = 1.0, gamma: float = 2.0**-10, max_landmarks: int = 2000) -> DataFrame:
    """Gaussian-kernel SVM fitted on the training lines; predicts every scoring line.

    The kernel is represented in Nystroem space over up to ``max_landmarks``
    training points, which is exact while the training set has no more
    distinct points than that.
    """
    with cached(parse_labeled_points(spark, base)) as train:
        model, mapper = ml.fit_kernel_svm_nystroem(train, c, gamma, max_landmarks)
    return ml.kernel_svm_predict(model, mapper, parse_feature_points(spark, base)).select("line_id", "prediction")


def classifier_comparison(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """``model, n, false_positives, false_negatives, error`` of every classifier on the same hold-out rows.

    All are fitted as in their own jobs, but on the train side of the key-hash
    split; ``majority`` always predicts the more frequent label of that side.
    """
    rows = _train(spark, base).withColumn("side", hash_side(seed, "line_id")).cache()
    train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
    kernel, mapper = ml.fit_kernel_svm_nystroem(train, 1.0, 2.0**-10)
    ones, n = train.agg(F.count_if(F.col("label") == 1.0), F.count(F.lit(1))).first()
    predicted = {
        "forest": ml.hard_vote(ml.fit_forest(train, seed=FOREST_SEED), test),
        "naive_bayes": ml.naive_bayes(train, test, points.N_LABELED_FEATURES),
        "linear_svm": ml.svm_margin(ml.fit_linear_svm(train), test),
        "kernel_svm": ml.kernel_svm_predict(kernel, mapper, test),
        "majority": test.withColumn("prediction", F.lit(1.0 if 2 * ones > n else 0.0)),
    }
    found = [ml.confusion(scored).select(F.lit(name).alias("model"), "*").first() for name, scored in predicted.items()]
    rows.unpersist()
    return spark.createDataFrame(found, "model string, n long, false_positives long, false_negatives long, error double")


def svm_grid_search(
    spark: SparkSession, base: str, c_exponents: range = range(-5, 10), gamma_exponents: range = range(-15, 3), max_landmarks: int = 2000
) -> DataFrame:
    """Correct test predictions of the kernel SVM for every (C, gamma) = powers of two.

    Test rows are valid scoring rows whose last field is 0 or 1.  Every cell
    fits the same soft-margin SVM as ``kernel_svm_job`` on the same training
    rows and landmarks; all cells advance together, one Spark job a step.
    """
    scored_lines = points.valid(points.feature_points(read_table(spark, base, "labeled_point_lines")))
    test = (
        scored_lines.where(is_decimal(F.col("last_field")))
        .withColumn("label", decimal_value(F.col("last_field")))
        .where(F.col("label").isin(0.0, 1.0))
    )
    train = parse_labeled_points(spark, base)
    models = svm_grid.fit_kernel_svms(train, [2.0**e for e in c_exponents], [2.0**e for e in gamma_exponents], max_landmarks)
    return svm_grid.correct_predictions(models, test)


def _named(spark: SparkSession, base: str) -> DataFrame:
    return ml.with_vector(parse_named_points(spark, base), points.N_NAMED_FEATURES)


def kmeans_named_points_job(spark: SparkSession, base: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Four k-means clusters of the named points: each point's cluster and centre."""
    with cached(_named(spark, base)) as pts:
        model = ml.fit_kmeans(pts, k, seed=seed)
    return ml.assign_clusters(model, pts)


def cluster_table_job(spark: SparkSession, base: str, output: str, k: int = 4, seed: int = 1) -> None:
    """Write ``cluster, title, line_id`` of every named point, sorted by cluster and title, as a Parquet table.

    Unlike the listing with one row per cluster, it holds clusters of any size.
    """
    assigned = kmeans_named_points_job(spark, base, k, seed).select("cluster", "title", "line_id")
    assigned.orderBy("cluster", "title", "line_id").write.parquet(output)


def cluster_members(spark: SparkSession, base: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Titles of each k-means cluster with the printed listing."""
    return ml.cluster_members(kmeans_named_points_job(spark, base, k, seed))


def kmeans_named_points_job_run(spark: SparkSession, base: str, output: str, k: int = 4) -> None:
    """Write one ``(cluster,[t1, t2, ])`` text line per cluster to ``output``."""
    listed = cluster_members(spark, base, k)
    listed.select(F.format_string("(%d,%s)", "cluster", "listing").alias("value")).write.text(output)


def kmeans_k_sweep(spark: SparkSession, base: str, ks: range = range(2, 9), seed: int = 1) -> DataFrame:
    """Clustering cost of k-means for each k."""
    with cached(_named(spark, base)) as pts:
        n = pts.count()
        rows = [(k, n, float(ml.fit_kmeans(pts, k, seed=seed, init="k-means||").summary.trainingCost)) for k in ks]
    return spark.createDataFrame(rows, "k int, n_points long, cost double")


def gaussian_mixture_job(spark: SparkSession, base: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Three-component Gaussian mixture of the named points: each point's component and posterior."""
    with cached(_named(spark, base)) as pts:
        model = ml.fit_gaussian_mixture(pts, k, seed=seed)
    return ml.assign_components(model, pts)


def gaussian_mixture_job_run(spark: SparkSession, base: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Fit the mixture, print each component's weight, mean and covariance, return the assignments."""
    with cached(_named(spark, base)) as pts:
        model = ml.fit_gaussian_mixture(pts, k, seed=seed)
    for i, (w, row) in enumerate(zip(model.weights, model.gaussiansDF.collect())):
        print(f"component {i}: weight={w:.6f}\n  mean={row['mean']}\n  cov=\n{row['cov']}")
    return ml.assign_components(model, pts)


# Plain SQL stating the same results, over labeled_point_lines, named_point_lines and libsvm_lines.
_NUM = r"[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*"

_LABELED_CTE = f"""
tr AS (SELECT line_id, string_split(line, ',') AS p FROM labeled_point_lines WHERE dataset = 'train'),
labeled AS (SELECT line_id, CAST(trim(p[9], ' \t') AS DOUBLE) AS label,
                   list_transform(p[1:8], lambda x: CAST(trim(x, ' \t') AS DOUBLE)) AS features
            FROM tr WHERE len(p) = 9
              AND len(list_filter(p[1:8], lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0
              AND regexp_full_match(p[9], '{_NUM}') AND CAST(trim(p[9], ' \t') AS DOUBLE) IN (0, 1))
"""

PARSE_LABELED_POINTS_SQL = f"WITH {_LABELED_CTE} SELECT line_id, label, features FROM labeled"

PARSE_FEATURE_POINTS_SQL = f"""
WITH sc AS (SELECT line_id, string_split(line, ',') AS p FROM labeled_point_lines WHERE dataset = 'score')
SELECT line_id, list_transform(p[1:8], lambda x: CAST(trim(x, ' \t') AS DOUBLE)) AS features
FROM sc WHERE len(p) = 9 AND len(list_filter(p[1:8], lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0
"""

PARSE_NAMED_POINTS_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, ',') AS p FROM named_point_lines)
SELECT line_id,
       CASE WHEN length(p[1]) >= 2 AND starts_with(p[1], '"') AND ends_with(p[1], '"')
            THEN p[1][2:length(p[1]) - 1] ELSE p[1] END AS title,
       list_transform(p[2:12], lambda x: CAST(trim(x, ' \t') AS DOUBLE)) AS features
FROM s WHERE len(p) = 12 AND len(list_filter(p[2:12], lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0
"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_LABELED_CTE}
SELECT line_id, CASE WHEN ('0x' || substr(md5('7:' || line_id), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS side
FROM labeled"""

NAIVE_BAYES_SQL = f"""WITH {_LABELED_CTE},
sc AS (SELECT line_id, string_split(line, ',') AS p FROM labeled_point_lines WHERE dataset = 'score'),
score AS (SELECT line_id, list_transform(p[1:8], lambda x: CAST(trim(x, ' \t') AS DOUBLE)) AS f
          FROM sc WHERE len(p) = 9 AND len(list_filter(p[1:8], lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0),
classes AS (SELECT unnest([0.0, 1.0]) AS c),
cells AS (SELECT c, j, coalesce((SELECT sum(features[j]) FROM labeled WHERE label = c), 0) AS s
          FROM classes, range(1, 9) r(j)),
model AS (SELECT c, ln(((SELECT count(*) FROM labeled WHERE label = c) + 1.0) / ((SELECT count(*) FROM labeled) + 2.0)) AS lp,
                 list(ln((s + 1.0) / ((SELECT sum(s) FROM cells c2 WHERE c2.c = cells.c) + 8.0)) ORDER BY j) AS lt
          FROM cells GROUP BY c),
scores AS (SELECT line_id, c, lp + list_sum(list_transform(range(1, 9), lambda j: f[j] * lt[j])) AS s FROM score, model)
SELECT line_id, CASE WHEN max(s) FILTER (WHERE c = 1.0) > max(s) FILTER (WHERE c = 0.0) THEN 1.0 ELSE 0.0 END AS prediction
FROM scores GROUP BY line_id"""

_LIBSVM_ITEM_SQL = r"[0-9]{1,9}:[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

PARSE_LIBSVM_POINTS_SQL = f"""
WITH s AS (SELECT line_id, regexp_split_to_array(trim(regexp_replace(line, '^\\s+|\\s+$', '', 'g')), '\\s+') AS it FROM libsvm_lines),
t AS (SELECT line_id, it[1] AS lab, it[2:] AS pairs FROM s),
u AS (SELECT line_id, lab, pairs,
             list_transform(pairs, lambda p: CAST(split_part(p, ':', 1) AS INTEGER)) AS idx
      FROM t WHERE regexp_full_match(lab, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND len(list_filter(pairs, lambda p: NOT regexp_full_match(p, '{_LIBSVM_ITEM_SQL}'))) = 0)
SELECT line_id, CAST(lab AS DOUBLE) AS label,
       list_transform(idx, lambda i: i - 1) AS indices,
       list_transform(pairs, lambda p: CAST(split_part(p, ':', 2) AS DOUBLE)) AS "values"
FROM u
WHERE len(list_filter(idx, lambda i: i < 1)) = 0
  AND len(list_filter(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1])) = 0
"""
