"""Features as of many moments: which payments count, and how often their time is parsed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerscore.operators.history import month_starts, rfms_before, rfms_history
from ledgerscore.operators.validation import payment_facts
from ledgerscore.plans.features import facts
from ledgerscore.sources.tables import read_table

MOMENTS = month_starts(dt.date(2024, 2, 1), 3)


def payments(spark, *rows):
    return spark.createDataFrame(rows, "customer_id string, transaction_start_time string, amount double")


def test_history_counts_only_timed_payments_before_each_moment(spark):
    # Made up for the test: edges of the moments, a repeated row, and rows without customer, time or amount.
    log = payments(spark, ("a", "2024-01-31T23:59:59Z", 10.0), ("a", "2024-02-01T00:00:00Z", 20.0),
                   ("a", "2024-02-01T00:00:00Z", 20.0), ("a", "2024-02-30T00:00:00Z", 99.0), ("a", None, 99.0),
                   (None, "2024-01-05T00:00:00Z", 99.0), ("b", "2024-03-31T12:00:00Z", float("nan")),
                   ("c", "2024-04-01T00:00:00Z", 5.0))
    got = {(r["as_of"].month, r["customer_id"]): (r["recency"], r["frequency"], r["monetary_value"], round(r["std_deviation"], 6))
           for r in rfms_history(payment_facts(log), MOMENTS).collect()}
    assert got == {(2, "a"): (0, 1, 10.0, 0.0), (3, "a"): (29, 3, 50 / 3, 5.773503), (4, "a"): (60, 3, 50 / 3, 5.773503),
                   (4, "b"): (0, 1, None, 0.0)}
    assert rfms_history(payment_facts(log), []).count() == 0


def test_history_parses_times_equally_often_for_any_number_of_moments(spark, data_root):
    def parses(months):
        history = rfms_history(facts(spark, f"{data_root}/sf0.001"), month_starts(dt.date(2024, 2, 1), months))
        return history._jdf.queryExecution().optimizedPlan().toString().count("try_make_timestamp")

    assert 0 < parses(12) == parses(1)


def test_history_moves_and_joins_each_part_once(spark, data_root):
    earlier = F.lag("frequency").over(Window.partitionBy("customer_id").orderBy("as_of"))
    history = rfms_history(facts(spark, f"{data_root}/sf0.001"), MOMENTS).withColumn("earlier", earlier)
    plan = history._jdf.queryExecution().executedPlan().toString()
    # One shuffle sums up the payments, one brings the parts of each customer together.
    assert plan.count("Exchange hashpartitioning") == 2
    # Months are laid out after the parts are joined (a plan begins with its last step).
    assert plan.index("Generate explode") < plan.index("collect_list")


def test_features_before_an_event_cut_its_own_day_by_time(spark):
    # Made up for the test: payments around the events' moments, and rows without customer, time or amount.
    log = payments(spark, ("a", "2024-03-01T08:00:00Z", 10.0), ("a", "2024-03-05T11:59:59Z", 20.0), ("a", "2024-03-05T12:00:00Z", 99.0),
                   ("a", "2024-03-05T12:00:00Z", 99.0), ("a", "2024-03-32T00:00:00Z", 99.0), ("a", None, 99.0), (None, "2024-03-01T00:00:00Z", 99.0),
                   ("b", "2024-03-05T00:00:00Z", None))
    events = spark.sql("""SELECT loan, customer, CAST(moment AS timestamp_ntz) AS moment FROM VALUES
        (1, 'a', '2024-03-05 12:00:00'), (2, 'a', '2024-03-05 12:00:01'), (3, 'a', '2024-03-01 08:00:00'),
        (4, 'b', '2024-03-06 00:00:00'), (5, 'c', '2024-03-06 00:00:00'), (6, 'a', NULL) AS t(loan, customer, moment)""")
    got = {r["loan"]: (r["recency"], r["frequency"], r["monetary_value"], round(r["std_deviation"], 6))
           for r in rfms_before(events.withColumnRenamed("customer", "customer_id"), "loan", "moment", payment_facts(log)).collect()}
    assert got == {1: (0, 2, 15.0, 7.071068), 2: (0, 4, 57.0, 48.66895), 3: (None, 0, None, 0.0), 4: (1, 1, None, 0.0),
                   5: (None, 0, None, 0.0), 6: (None, 0, None, 0.0)}


def test_features_before_an_event_parse_times_once_and_once_more_on_its_day(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    loans = read_table(spark, data_dir, "loan_outcomes").select("loan_id", "customer_id", "granted_at")
    plan = rfms_before(loans, "loan_id", "granted_at", facts(spark, data_dir))._jdf.queryExecution().optimizedPlan().toString()
    # The daily sums parse once; the payments of an event's day are filtered by time first.
    assert plan.count("try_make_timestamp") == 3
