"""Real loan outcomes: training on defaults, and checks of the scorecard and of the proxy label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import metrics as m
from ledgerscore.operators import training as tr
from ledgerscore.operators.binning import woe_transform
from ledgerscore.operators.coefficients import coefficient_map
from ledgerscore.operators.history import RFMS, rfms_before
from ledgerscore.operators.isotonic import pooled
from ledgerscore.operators.sampling import stratified_split
from ledgerscore.operators.scoring import score_customers
from ledgerscore.plans.features import facts, quantile_proxy_label, rfms_fixed_date
from ledgerscore.plans.scorecard_flow import ENCODED_COLUMNS, fit_woe
from ledgerscore.plans.sqltext import ACTIVITY, FACTS, LABELLED, RFMS_FIXED, ZSCORES, floor_days
from ledgerscore.plans.training import SEED, coefficient_frame
from ledgerscore.plans.woe import POINTS_OF_RFMS, RFMS_POINTS, raw_to_points_scoring
from ledgerscore.session import reliable_checkpoint, scratch_folder, stored
from ledgerscore.sources.tables import read_payments, read_table

BAND = 20  # points that double the odds


def loan_training_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Finished loans with the behaviour of their customers as known when they were granted; written."""
    loans = read_table(spark, data_dir, "loan_outcomes").where("customer_id IS NOT NULL AND defaulted IS NOT NULL")
    known = rfms_before(loans.select("loan_id", "customer_id", "granted_at", "defaulted"), "loan_id", "granted_at",
                        facts(spark, data_dir))
    return stored(known.select("loan_id", "customer_id", *RFMS, "defaulted"), "loan-training", output_dir)


def ranking_report(scored: DataFrame) -> DataFrame:
    """AUC, Gini and KS of the log-odds against ``defaulted``, over rows with both."""
    rows = scored.select(F.lit("loans").alias("scored"), F.col("defaulted").alias("label"), F.col("logit").alias("score"))
    return m.ranking_metrics(m.score_levels(rows.dropna(), ["scored"]), ["scored"]).select(
        "auc", "gini", F.col("ks_roc").alias("ks"))


def loan_scorecard_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A scorecard fitted on real defaults, tested on held-out loans, and applied to every customer.

    Writes ``lookup``, ``coefficients``, ``test_report`` and the scored
    ``customers``; the scores come from the lookup and coefficients as written.
    """
    out = (output_dir or scratch_folder(spark, "loan-scorecard")).rstrip("/")
    loans = loan_training_table(spark, data_dir, f"{out}/training").withColumn("loan", F.col("loan_id").cast("string"))
    split = reliable_checkpoint(stratified_split(loans, "defaulted", key="loan", seed=SEED))
    train = split.where("split = 'train'")
    lookup = stored(fit_woe(train, label_col="defaulted")[1].coalesce(1), "lookup", f"{out}/lookup")
    encoded = woe_transform(train, lookup, keep=["defaulted"], with_bin=False, include_lowest=True)
    weighted = tr.with_balanced_weight(reliable_checkpoint(encoded.dropna(subset=ENCODED_COLUMNS)), "defaulted")
    fit = tr.penalized_logistic(weighted, ENCODED_COLUMNS, "defaulted", "_weight", C=1.0)
    coefficients = coefficient_map(stored(coefficient_frame(spark, fit).coalesce(1), "coefficients", f"{out}/coefficients"))
    tested = score_customers(split.where("split = 'test'"), lookup, coefficients, ["defaulted"], include_lowest=True)
    ranking_report(tested).write.parquet(f"{out}/test_report")
    customers = score_customers(rfms_fixed_date(spark, data_dir), lookup, coefficients, include_lowest=True)
    return stored(customers, "customers", f"{out}/customers")


def scored_loans(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Finished loans with log-odds and points as of their granting, by the stored scorecard."""
    coefficients = coefficient_map(read_table(spark, data_dir, "coefficients"))
    loans = loan_training_table(spark, data_dir, output_dir)
    return reliable_checkpoint(score_customers(loans, read_table(spark, data_dir, "bin_lookup"), coefficients, ["defaulted"]))


def scorecard_backtest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Expected and observed defaults per band of points, each loan scored as of its granting.

    Writes the ranking quality of these scores to ``report`` in the output folder.
    """
    out = (output_dir or scratch_folder(spark, "scorecard-backtest")).rstrip("/")
    scored = scored_loans(spark, data_dir, f"{out}/loans")
    ranking_report(scored).write.parquet(f"{out}/report")
    band = (F.floor(F.col("points") / BAND) * BAND).cast("int")
    bands = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col("defaulted") == 1).alias("n_defaults"),
        F.avg(F.when(F.col("points").isNotNull(), 1 / (1 + F.exp(-F.col("logit"))))).alias("expected_rate"))
    return bands.select("band", "n_loans", "n_defaults", (F.col("n_defaults") / F.col("n_loans")).alias("default_rate"),
                        "expected_rate")


def default_probability_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The probability of default behind each customer's points, learned from how loans turned out.

    Default rates per value of the points are fitted by a function that never
    rises with the points.  Writes this function to ``calibration`` (the rate
    holds from ``points`` on) and the ``customers`` with their probability.
    """
    out = (output_dir or scratch_folder(spark, "default-probability")).rstrip("/")
    # Points are whole numbers made of a few bins per feature, so they have few values.
    rates = scored_loans(spark, data_dir, f"{out}/loans").where("points IS NOT NULL").groupBy("points").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("defaulted") == 1).alias("bad")).orderBy("points").collect()
    steps = [(rates[b.begin]["points"], b.bad / b.total) for b in pooled([(r["n"], r["bad"]) for r in rates], rising=False)]
    table = stored(spark.createDataFrame(steps, "points int, default_probability double").coalesce(1), "calibration", f"{out}/calibration")
    step = F.array_sort(F.collect_list(F.struct("points", "default_probability")))
    searched = table.agg(step.alias("steps")).select("steps", F.col("steps.points").alias("edges")).select(
        "*", m.block_heads(F.col("edges")).alias("heads"))
    customers = raw_to_points_scoring(spark, data_dir).crossJoin(F.broadcast(searched))
    place = F.greatest(m.count_below(F.col("edges"), F.col("heads"), F.col("points") + 1) - 1, F.lit(0))
    probability = F.when(F.col("points").isNotNull(), F.get("steps", place)["default_probability"])
    return stored(customers.select("customer_id", "points", probability.alias("default_probability")), "customers", f"{out}/customers")


def proxy_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the proxy label flags the customers of each payment channel, and those of them who repaid."""
    used = read_payments(spark, data_dir).where("customer_id IS NOT NULL AND channel_id IS NOT NULL").groupBy("customer_id", "channel_id").count()
    # The most used channel; of equally used ones the first by name.
    main = used.groupBy("customer_id").agg(F.min(F.struct(-F.col("count"), "channel_id"))["channel_id"].alias("channel_id"))
    loans = read_table(spark, data_dir, "loan_outcomes").where("defaulted IS NOT NULL").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("defaulted") == 1).alias("defaults"))
    customers = (quantile_proxy_label(spark, data_dir).select("customer_id", (F.col("default_proxy") == 1).alias("flagged"))
                 .join(main, "customer_id", "left").join(loans, "customer_id", "left").fillna(0, ["loans", "defaults"]))
    repaid = F.col("loans") - F.col("defaults")
    share = lambda part, whole: F.try_divide(F.sum(part).cast("double"), F.sum(whole))
    return customers.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg(F.col("flagged").cast("int")).alias("flagged_rate"),
        F.sum("loans").alias("n_loans"), share(F.col("defaults"), F.col("loans")).alias("default_rate"),
        share(F.when(F.col("flagged"), repaid).otherwise(0), repaid).alias("repaid_flagged_rate"))


def proxy_label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults of customers that the proxy label calls good, bad, or does not know."""
    loans = read_table(spark, data_dir, "loan_outcomes").where("defaulted IS NOT NULL").select("customer_id", "defaulted")
    labels = quantile_proxy_label(spark, data_dir).select("customer_id", "default_proxy")
    # Loans of one customer are joined first, so the distinct count has one row per customer.
    per_customer = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"),
                                                    F.count_if(F.col("defaulted") == 1).alias("defaults"))
    groups = reliable_checkpoint(per_customer.join(labels, "customer_id", "left").groupBy("default_proxy").agg(
        F.count("customer_id").alias("n_customers"), F.sum("loans").alias("n_loans"),
        F.sum("defaults").alias("n_defaults")))
    total = groups.agg(F.sum("n_defaults")).first()[0]
    return groups.select("*", (F.col("n_defaults") / F.col("n_loans")).alias("default_rate"),
                         F.try_divide(F.col("n_defaults").cast("double"), F.lit(total)).alias("share_of_defaults"))


# ------------------------------------------------------------------ SQL of the result (DuckDB)

_LOANS = f"""{FACTS},
loans AS (
  SELECT l.loan_id, l.customer_id, {floor_days('max(f.t)', 'l.granted_at')} AS recency, count(f.t) AS frequency,
         avg(f.amount) AS monetary_value, coalesce(stddev_samp(f.amount), 0.0) AS std_deviation, l.defaulted
  FROM loan_outcomes l LEFT JOIN facts f ON f.customer_id = l.customer_id AND f.t < l.granted_at
  WHERE l.customer_id IS NOT NULL AND l.defaulted IS NOT NULL
  GROUP BY l.loan_id, l.customer_id, l.granted_at, l.defaulted)"""

LOAN_TRAINING_TABLE_SQL = f"WITH {_LOANS} SELECT * FROM loans"

SCORECARD_BACKTEST_SQL = f"""WITH {_LOANS}, rfms AS (SELECT * REPLACE (loan_id AS customer_id) FROM loans),
{POINTS_OF_RFMS}
SELECT CAST(floor(points / 20) * 20 AS INTEGER) AS band, count(*) AS n_loans,
       count(*) FILTER (WHERE defaulted = 1) AS n_defaults, n_defaults / n_loans AS default_rate,
       avg(1 / (1 + exp(-logit))) AS expected_rate
FROM scored_points p JOIN loans l ON l.loan_id = p.customer_id GROUP BY band"""

PROXY_LABEL_VALIDATION_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED}
SELECT default_proxy, count(DISTINCT l.customer_id) AS n_customers, count(*) AS n_loans,
       count(*) FILTER (WHERE defaulted = 1) AS n_defaults, n_defaults / n_loans AS default_rate,
       n_defaults / nullif(sum(n_defaults) OVER (), 0) AS share_of_defaults
FROM loan_outcomes l LEFT JOIN labelled b ON b.customer_id = l.customer_id
WHERE defaulted IS NOT NULL GROUP BY default_proxy"""

# At each value of the points, the lowest of the highest mean rates of the runs of values around it.
DEFAULT_PROBABILITY_SQL = f"""WITH {_LOANS.replace("facts AS", "loan_facts AS").replace("JOIN facts", "JOIN loan_facts")},
of_loans AS (WITH rfms AS (SELECT * REPLACE (loan_id AS customer_id) FROM loans), {POINTS_OF_RFMS}
             SELECT points, count(*) AS n, count(*) FILTER (WHERE defaulted = 1) AS bad
             FROM scored_points p JOIN loans l ON l.loan_id = p.customer_id WHERE points IS NOT NULL GROUP BY points),
runs AS (SELECT a.points AS j, b.points AS k, sum(o.bad) / sum(o.n) AS rate
         FROM of_loans a JOIN of_loans b ON a.points <= b.points JOIN of_loans o ON o.points BETWEEN a.points AND b.points GROUP BY ALL),
q AS (SELECT points, min(high) AS q FROM (
        SELECT o.points, r.j, max(r.rate) AS high FROM of_loans o JOIN runs r ON o.points BETWEEN r.j AND r.k GROUP BY ALL) GROUP BY points),
customers AS (WITH {RFMS_POINTS} SELECT customer_id, points FROM scored_points)
SELECT customer_id, points, CASE WHEN points IS NOT NULL THEN coalesce(
         (SELECT arg_max(q.q, q.points) FROM q WHERE q.points <= c.points), (SELECT arg_min(q.q, q.points) FROM q)) END AS default_probability
FROM customers c"""

PROXY_BIAS_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED},
used AS (SELECT customer_id, channel_id, count(*) AS n FROM payments WHERE channel_id IS NOT NULL GROUP BY ALL),
main AS (SELECT customer_id, channel_id FROM used
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel_id) = 1),
c AS (SELECT l.customer_id, m.channel_id, default_proxy AS flagged FROM labelled l LEFT JOIN main m USING (customer_id)),
o AS (SELECT c.*, defaulted FROM c JOIN loan_outcomes USING (customer_id) WHERE defaulted IS NOT NULL)
SELECT channel_id, count(*) AS n_customers, avg(flagged) AS flagged_rate,
       (SELECT count(*) FROM o WHERE o.channel_id IS NOT DISTINCT FROM c.channel_id) AS n_loans,
       (SELECT avg(defaulted) FROM o WHERE o.channel_id IS NOT DISTINCT FROM c.channel_id) AS default_rate,
       (SELECT avg(flagged) FROM o WHERE o.channel_id IS NOT DISTINCT FROM c.channel_id AND defaulted = 0) AS repaid_flagged_rate
FROM c GROUP BY channel_id"""
