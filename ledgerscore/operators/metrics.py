"""Model evaluation over tables of labels and scores, per group (run and split).

All metrics are computed for every group at once:

* confusion counts (accuracy, precision, recall, F1) are one grouped
  aggregate with map-side combine;
* exact AUC and the ROC curve come from per-(group, score) counts and one
  distributed ordered scan over distinct scores (no window over a whole
  group, so a run with billions of customers still spreads over the cluster);
* the row-level two-sided KS statistic uses the same scan over rows ordered
  by score and customer;
* the binned AUC of model tuning groups scores into at most 1,000
  equal-frequency bins per group, found by approximate quantiles.

A group with only one class gets null for the ranking metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.scorecard import risk_level, valid_probability
from ledgerscore.operators.ordering import ordered_scan
from ledgerscore.session import reliable_checkpoint, stored

GROUP = ["run_id", "split"]


def usable_scores(scores: DataFrame, group: list[str] = GROUP, key: str = "customer_id") -> DataFrame:
    """Rows with a label and a score; repeated copies of a (run, customer) row count once."""
    ids = [c for c in group if c != "split"] + [key]
    return (scores.dropDuplicates(ids)
            .where(F.col("label").isNotNull() & F.col("score").isNotNull()))


def confusion_metrics(usable: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 over rows with a prediction."""
    p = F.col("prediction")
    y = F.col("label")
    counts = usable.where(p.isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(p == y).alias("_right"),
        F.count_if((p == 1) & (y == 1)).alias("_tp"), F.count_if((p == 1) & (y == 0)).alias("_fp"),
        F.count_if((p == 0) & (y == 1)).alias("_fn"))
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    return counts.select(
        *group,
        F.try_divide(F.col("_right").cast("double"), F.col("_n")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_levels(usable: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Per group and distinct score: positives and negatives at, below and at-or-above it."""
    levels = usable.groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    scanned = ordered_scan(levels, [F.col("score").asc()], group_cols=group, sum_cols=["pos", "neg"],
                           with_totals=True)
    return scanned.select(
        *group, "score", "pos", "neg",
        (F.col("cum_pos") - F.col("pos")).alias("pos_below"),
        (F.col("cum_neg") - F.col("neg")).alias("neg_below"),
        F.col("total_pos").alias("n_pos"), F.col("total_neg").alias("n_neg"))


def roc_points(levels: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """True and false positive rates at each distinct score threshold (score >= t)."""
    tpr = F.try_divide((F.col("n_pos") - F.col("pos_below")).cast("double"), F.col("n_pos"))
    fpr = F.try_divide((F.col("n_neg") - F.col("neg_below")).cast("double"), F.col("n_neg"))
    return levels.select(*group, F.col("score").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def ranking_metrics(levels: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Exact AUC (ties count one half), Gini and one-sided KS per group."""
    pairs = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    gap = ((F.col("n_pos") - F.col("pos_below")) / F.col("n_pos")
           - (F.col("n_neg") - F.col("neg_below")) / F.col("n_neg"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    agg = levels.groupBy(*group).agg(
        F.sum(pairs).alias("_pairs"), F.first("n_pos").alias("_np"), F.first("n_neg").alias("_nn"),
        F.max(F.when(both, gap)).alias("_gap"))
    ok = (F.col("_np") > 0) & (F.col("_nn") > 0)
    auc = F.when(ok, F.col("_pairs") / (F.col("_np").cast("double") * F.col("_nn")))
    return agg.select(*group, auc.alias("auc"), F.when(ok, 2 * auc - 1).alias("gini"),
                      F.when(ok, F.greatest(F.col("_gap"), F.lit(0.0))).alias("ks_roc"))


def cumulative_class_shares(usable: DataFrame, group: list[str] = GROUP, key: str = "customer_id") -> DataFrame:
    """Running shares of goods and bads, row by row in ascending score (ties by key)."""
    rows = usable.select(*group, key, "score", (F.col("label") == 1).cast("long").alias("bad"),
                         (F.col("label") == 0).cast("long").alias("good"))
    scanned = ordered_scan(rows, [F.col("score").asc(), F.col(key).asc()], group_cols=group,
                           sum_cols=["good", "bad"], with_totals=True)
    return scanned.select(
        *group, key, "score",
        F.try_divide(F.col("cum_good").cast("double"), F.col("total_good")).alias("cum_good_share"),
        F.try_divide(F.col("cum_bad").cast("double"), F.col("total_bad")).alias("cum_bad_share"))


def ks_cumulative(shares: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Largest absolute gap between running good and bad shares per group."""
    return shares.groupBy(*group).agg(
        F.max(F.abs(F.col("cum_good_share") - F.col("cum_bad_share"))).alias("ks"))


SEARCH_BLOCK = 32


def block_heads(edges, block: int = SEARCH_BLOCK):
    """Every ``block``-th element of a sorted array: the index of a two-level search."""
    return F.filter(F.transform(edges, lambda e, i: F.when(i % block == 0, e)), lambda e: e.isNotNull())


def count_below(edges, heads, score, block: int = SEARCH_BLOCK):
    """Number of sorted ``edges`` below ``score`` in about 2 * sqrt(len) comparisons.

    The heads (from :func:`block_heads`) locate the block holding the score;
    only that block is scanned.
    """
    c = F.size(F.filter(heads, lambda e: e < score))
    inside = F.slice(edges, (c - 1) * block + 1, block)
    return F.when(c == 0, F.lit(0)).otherwise((c - 1) * block + F.size(F.filter(inside, lambda e: e < score)))


def binned_auc(usable: DataFrame, group: list[str] = GROUP, n_bins: int = 1000) -> DataFrame:
    """AUC from at most ``n_bins`` equal-frequency score bins per group.

    Pairs inside one bin count one half, so the error is bounded by the share
    of pairs that share a bin.  Bin edges come from one approximate-quantile
    aggregate (rank error 1 / ``n_bins``, groups x ``n_bins`` numbers); each
    row finds its bin with a two-level search, and the per-bin counts hold at
    most ``n_bins`` rows per group, so their running sums stay small.
    """
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = usable.groupBy(*group).agg(
        F.array_sort(F.array_distinct(F.percentile_approx("score", probs, n_bins))).alias("_edges"))
    edges = edges.select(*group, "_edges", block_heads(F.col("_edges")).alias("_heads"))
    # Written out first: Spark then broadcasts the edges if their size allows it, and
    # otherwise splits the join of a large group.
    binned = usable.join(stored(edges, "edges"), group).select(
        *group, count_below(F.col("_edges"), F.col("_heads"), F.col("score")).alias("_bin"), "label")
    per_bin = binned.groupBy(*group, "_bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    w = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    acc = per_bin.select("*", F.coalesce(F.sum("neg").over(w), F.lit(0)).alias("neg_below"))
    agg = acc.groupBy(*group).agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_pairs"),
                                  F.sum("pos").alias("_np"), F.sum("neg").alias("_nn"))
    ok = (F.col("_np") > 0) & (F.col("_nn") > 0)
    return agg.select(*group, F.when(ok, F.col("_pairs") / (F.col("_np").cast("double") * F.col("_nn"))).alias("auc"))


def evaluation_report(scores: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Every metric of each group in one row: n_rows, AUC, Gini, both KS, confusion metrics."""
    usable = reliable_checkpoint(usable_scores(scores, group))
    counts = usable.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"))
    ranking = ranking_metrics(score_levels(usable, group), group)
    ks_cum = ks_cumulative(cumulative_class_shares(usable, group), group)
    both = (usable.groupBy(*group).agg(F.count_if(F.col("label") == 1).alias("_p"),
                                       F.count_if(F.col("label") == 0).alias("_q")))
    conf = confusion_metrics(usable, group)
    out = (counts.join(ranking, group, "left").join(ks_cum, group, "left")
           .join(both, group, "left").join(conf, group, "left"))
    ok = (F.col("_p") > 0) & (F.col("_q") > 0)
    return out.select(*group, "n_rows", "auc", "gini", "ks_roc", F.when(ok, F.col("ks")).alias("ks_cumulative"),
                      "accuracy", "precision", "recall", "f1")


def risk_levels(scores: DataFrame) -> DataFrame:
    """Risk level and probability check of each stored score, copies counted once."""
    return scores.dropDuplicates(["run_id", "customer_id"]).select(
        "run_id", "customer_id", "score", risk_level(F.col("score")).alias("risk_level"),
        valid_probability(F.col("score")).alias("valid_probability"))
