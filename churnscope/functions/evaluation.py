"""Classifier evaluation as distributed aggregates: ROC points, exact AUC, classification report, histograms.

Scores are first reduced to one row per (group, distinct score) with positive and negative counts, so
a score shared by many customers costs one row. ROC needs, for every distinct score, the counts at or
above it, which is a running total in score order. A single window over all distinct scores would put
them in one task, so the running total is taken in two levels: scores fall into ``buckets`` equal-width
buckets of the score's range; bucket totals (at most ``buckets`` rows per group) get their running offsets,
and a window partitioned by (group, bucket) finishes the running total inside each bucket.

AUC is the probability that a random positive outscores a random negative, ties counting one half:
``(P*N - sum pos(s)*neg_at_or_above(s) + sum pos(s)*neg(s)/2) / (P*N)``, summed exactly in decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col
_DEC = "decimal(38,0)"


def _with_group(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, by
    return df.withColumn("_group", F.lit(0)), ["_group"]


def score_counts(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """(by..., score, pos, neg): customers per distinct score with label 1 and label 0; null scores are dropped."""
    by = by or []
    return (
        df.filter(c(score).isNotNull() & c(label).isNotNull())
        .groupBy(*by, c(score).alias("score"))
        .agg(F.count_if(c(label) == 1).alias("pos"), F.count_if(c(label) != 1).alias("neg"))
    )


def running_counts_desc(counts: DataFrame, by: list[str], top: float, buckets: int = 1024) -> DataFrame:
    """Add cum_pos / cum_neg = counts with score >= this score, per group, in two distributed levels.

    Also adds the group's totals ``total_pos`` and ``total_neg``. Scores are expected between 0 and ``top``;
    others fall into the outermost buckets, which keeps the result right.
    """
    counts, keys = _with_group(counts, by)
    place = F.floor(c("score") / F.lit(float(top)) * buckets)
    tagged = counts.withColumn("_bucket", F.greatest(F.least(place, F.lit(buckets - 1)), F.lit(0)).cast("int"))
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    group = Window.partitionBy(*keys)
    before = group.orderBy(c("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_pos_before"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_before"),
        F.sum("_bpos").over(group).alias("total_pos"),
        F.sum("_bneg").over(group).alias("total_neg"),
    )
    inside = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(c("score").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = (
        tagged.join(offsets, on=[*keys, "_bucket"])
        .withColumn("cum_pos", c("_pos_before") + F.sum("pos").over(inside))
        .withColumn("cum_neg", c("_neg_before") + F.sum("neg").over(inside))
        .drop("_bucket", "_pos_before", "_neg_before")
    )
    return out if by else out.drop("_group")


def roc_points(counts: DataFrame, by: list[str], top: float, buckets: int = 1024) -> DataFrame:
    """(by..., threshold, fpr, tpr): one row per distinct score plus the (null, 0, 0) origin per group."""
    running = running_counts_desc(counts, by, top, buckets)
    keyed, keys = _with_group(running, by)
    pts = keyed.select(
        *keys,
        c("score").alias("threshold"),
        F.try_divide(c("cum_neg").cast("double"), c("total_neg").cast("double")).alias("fpr"),
        F.try_divide(c("cum_pos").cast("double"), c("total_pos").cast("double")).alias("tpr"),
    )
    origin = counts if by else counts.withColumn("_group", F.lit(0))
    origin = origin.select(*keys).distinct().select(
        *keys,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    out = pts.unionByName(origin)
    return out if by else out.drop("_group")


def auc_from_counts(counts: DataFrame, by: list[str], top: float, buckets: int = 1024) -> DataFrame:
    """(by..., positives, negatives, auc) with ties counting one half; auc is null when a class is empty."""
    running = running_counts_desc(counts, by, top, buckets)
    keyed, keys = _with_group(running, by)
    agg = keyed.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(c("pos").cast(_DEC) * c("cum_neg").cast(_DEC)).alias("_above"),
        F.sum(c("pos").cast(_DEC) * c("neg").cast(_DEC)).alias("_ties"),
    )
    pn = c("positives").cast(_DEC) * c("negatives").cast(_DEC)
    wins = pn - c("_above") + c("_ties") / F.lit(2)
    out = agg.select(*keys, "positives", "negatives", F.try_divide(wins, pn).cast("double").alias("auc"))
    return out if by else out.drop("_group")


def _ratio0(num: Column, den: Column) -> Column:
    """num / den in doubles, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio0(F.lit(2.0) * p * r, p + r)


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro / weighted averages (5 rows).

    Computed from the four confusion-matrix cells of one aggregation; a zero denominator gives 0.
    """
    cells = df.agg(
        F.count_if((c(label) == 1) & (c(prediction) == 1)).alias("tp"),
        F.count_if((c(label) == 0) & (c(prediction) == 1)).alias("fp"),
        F.count_if((c(label) == 1) & (c(prediction) == 0)).alias("fn"),
        F.count_if((c(label) == 0) & (c(prediction) == 0)).alias("tn"),
    )
    tp, fp, fn, tn = c("tp"), c("fp"), c("fn"), c("tn")
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0

    def weighted(a: Column, b: Column) -> Column:
        return _ratio0(a * s0 + b * s1, n)

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, _ratio0(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return cells.select(F.inline(rows))


def density_histogram(df: DataFrame, score: str, cls: str, bins: int = 30) -> DataFrame:
    """Equal-width density histogram of ``score`` per class ``cls`` over the class's own [min, max].

    Bins are closed on the left and open on the right except the last, closed on both ends; a class
    whose scores are all equal spans [v - 0.5, v + 0.5]. Every bin is reported, empty ones with 0. Rows are counted
    per score first, so the classes, however large, meet their ranges with one row for each score.
    """
    known = df.filter(c(score).isNotNull() & c(cls).isNotNull()).select(c(cls).alias("_cls"), c(score).alias("_s"))
    scored = known.groupBy("_cls", "_s").agg(F.count(F.lit(1)).alias("_same"))
    stats = scored.groupBy("_cls").agg(F.min("_s").alias("_min"), F.max("_s").alias("_max"), F.sum("_same").alias("_n"))
    stats = stats.select(
        "_cls",
        "_n",
        F.when(c("_min") == c("_max"), c("_min") - 0.5).otherwise(c("_min")).alias("_lo"),
        F.when(c("_min") == c("_max"), c("_max") + 0.5).otherwise(c("_max")).alias("_hi"),
    ).withColumn("_w", (c("_hi") - c("_lo")) / F.lit(float(bins)))
    binned = (
        scored.join(stats, on="_cls")
        .select("_cls", "_same", F.least(F.floor((c("_s") - c("_lo")) / c("_w")), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("_cls", "bin")
        .agg(F.sum("_same").alias("count"))
    )
    grid = stats.select("_cls", "_n", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(binned, on=["_cls", "bin"], how="left")
        .select(
            c("_cls").alias(cls),
            "bin",
            (c("_lo") + c("bin") * c("_w")).alias("bin_start"),
            (c("_lo") + (c("bin") + 1) * c("_w")).alias("bin_end"),
            F.coalesce(c("count"), F.lit(0)).cast("long").alias("count"),
            (F.coalesce(c("count"), F.lit(0)) / (c("_n") * c("_w"))).alias("density"),
        )
        .orderBy(cls, "bin")
    )


def stable_hash(key: Column, seed: int) -> Column:
    """A 60-bit non-negative hash of ``key`` under ``seed``, from MD5, so any engine can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def stable_hash_sql(key_sql: str, seed: int) -> str:
    """The same hash in DuckDB SQL."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15)) AS BIGINT)"
