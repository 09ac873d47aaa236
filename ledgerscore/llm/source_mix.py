"""Mix sources to target weights by weighted fair queueing.

Documents of a source wait in a random but fixed order.  Each gets a virtual
finish time: the words its source has sent up to and including it, divided by
the source's target.  Sending all documents in the order of their finish times
until the budget is spent serves every source in proportion, wherever the cut
falls.  Documents may be sent again once their source has run out.

All of it is DataFrame work on one small row per document; both running sums
come from range-partitioned sorts, so a source with a third of all documents is
spread over tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table, whole_rows, word_count
from ledgerscore.operators.ordering import ordered_scan
from ledgerscore.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the input, and how often a document may be sent.
BUDGET_SHARE = 1.5
MAX_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources by code point (null last) weigh ``weights`` in turn and share
    ``budget_share`` of all words.  No target exceeds ``max_copies`` times the
    source's words; what that leaves over goes to the others by weight.  With
    sources ordered by words per weight, the first ones are those at their
    limit, so one running sum settles all shares.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    limit = max_copies * F.col("source_size")
    fullest_last = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = fullest_last.rowsBetween(Window.unboundedPreceding, -1), fullest_last.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    # What each unit of weight would get if all sources before this one were at their limit.
    per_weight = ((budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                  / F.sum("weight").over(rest))
    shared = weighed.withColumn("limit", limit.cast("double")).withColumn("per_weight", per_weight)
    # Shares after the first that fits are too small, as they set off limits that are not reached.
    level = F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"), F.col("per_weight"))).over(everything)
    return shared.select("source", "source_size",
                         F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                max_copies: int = MAX_COPIES, size: Column | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns doc_id, source, size (words, or the given column), source_size,
    target and copies (0 to ``max_copies``).  A null source is a source; a null
    or blank text has size 0 and is taken as soon as its turn comes; repeated
    rows count one by one.  The order depends on doc_id and size alone, so
    reruns agree.
    """
    # Three steps need the sizes: keep them, so that the texts are read once.
    sized = reliable_checkpoint(
        docs.select("doc_id", "source", (word_count(F.col("text")) if size is None else size).alias("size")))
    queued = ordered_scan(sized, [F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")], ["source"], ["size"],
                          position_col="place", with_totals=True)
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, budget_share, max_copies).withColumnRenamed("source", "_source")
    sent = (queued.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1)))))
    # A source without words has a target of 0.
    finish = F.coalesce(F.try_divide(F.col("copy") * F.col("total_size") + F.col("cum_size"), F.col("target")), F.lit(0.0))
    timed = sent.select("doc_id", "source", "place", "size", "source_size", "target", finish.alias("finish"))
    served = ordered_scan(timed, [F.col("finish"), F.col("source"), F.col("place")], sum_cols=["size"],
                          position_col="turn", with_totals=True)
    # All copies of everything together are max_copies times the input.
    budget = F.col("total_size") / max_copies * budget_share
    return (served.groupBy("source", "place")
            .agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("size"),
                 F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                 F.count_if(F.col("cum_size") <= budget).alias("copies"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; rows that share a doc_id are taken alike."""
    copies = (mix_sources(docs, weights).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
              .where("copies > 0"))
    taken = whole_rows(docs).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
