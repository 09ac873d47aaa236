"""Validation and features of JSON scoring requests.

Bodies are parsed once into Spark's ``variant`` type; type checks use the
variant's own type tags, and a request's transactions are handled with
higher-order array functions.  Each request is therefore one row from parse
to features: no explode, no regrouping and no shuffle, whatever the number
of requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.dates import whole_days_between
from ledgerscore.functions.scorecard import WOE_TERMS
from ledgerscore.functions.timeparse import _parse

# Risk-request times must be exactly yyyy-MM-ddTHH:mm:ss (no zone suffix).
REQUEST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
TRANSACTION_FIELDS = "transactions:array<struct<CustomerID:variant,TransactionAmount:variant,TransactionStartTime:variant>>"
NUMERIC_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Rejection reasons, in the order they are checked.
NULL_BODY = "null body"
BAD_JSON = "bad json"
INVALID_TRANSACTION = "invalid transaction"
NOT_ONE_CUSTOMER = "not one customer"
MISSING_FIELD = "missing field"
NOT_A_NUMBER = "not a number"


def _whole_json(body: Column, fields: str) -> Column:
    """The parsed body, null unless all of it is one JSON value.

    The parser ignores what follows the first value.  Inside an array trailing
    text breaks the brackets, inside an object a second value breaks the field.
    It may also reject objects that repeat a key; these are read by the schema
    ``fields`` instead, which keeps the last value of each key that fits its type.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    by_schema = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{fields}>>", STRICT_JSON)
    return F.coalesce(F.when(in_array & in_object, F.try_parse_json(body)),
                      F.when(F.size(by_schema) == 1, F.try_parse_json(F.to_json(F.get(by_schema, F.lit(0))))))


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_number(v: Column, path: str) -> Column:
    return _type_of(v, path).rlike(NUMERIC_TYPE_PATTERN)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_risk_requests(requests: DataFrame) -> DataFrame:
    """Parse bodies into ``request_id``, ``reason``, ``valid``, ``customer_id``, ``n_transactions``
    and the typed ``transactions`` array (customer, amount, time) of valid requests."""
    v = _whole_json(F.col("body"), TRANSACTION_FIELDS)
    arr = F.when(_type_of(v, "$.transactions").startswith("ARRAY"),
                 F.try_variant_get(v, "$.transactions", "array<variant>"))
    parsed = requests.select("request_id", F.col("body").isNull().alias("_null"), arr.alias("_arr"))

    def element_ok(e):
        time_text = F.try_variant_get(e, "$.TransactionStartTime", "string")
        ok = ((_type_of(e, "$.CustomerID") == "STRING")
              & _is_number(e, "$.TransactionAmount")
              & (F.try_variant_get(e, "$.TransactionAmount", "double") > 0)
              & (_type_of(e, "$.TransactionStartTime") == "STRING")
              & _parse(time_text, REQUEST_TIME_PATTERN).isNotNull())
        return F.coalesce(ok, F.lit(False))

    customers = F.array_distinct(F.transform("_arr", lambda e: F.try_variant_get(e, "$.CustomerID", "string")))
    reason = (F.when(F.col("_null"), F.lit(NULL_BODY))
              .when(F.col("_arr").isNull(), F.lit(BAD_JSON))
              .when(~F.forall("_arr", element_ok), F.lit(INVALID_TRANSACTION))
              .when(F.size(customers) != 1, F.lit(NOT_ONE_CUSTOMER)))
    txs = F.transform("_arr", lambda e: F.struct(
        F.try_variant_get(e, "$.CustomerID", "string").alias("customer_id"),
        F.try_variant_get(e, "$.TransactionAmount", "double").alias("amount"),
        _parse(F.try_variant_get(e, "$.TransactionStartTime", "string"), REQUEST_TIME_PATTERN).alias("event_time")))
    out = parsed.select("request_id", reason.alias("reason"), customers.alias("_customers"),
                        F.size("_arr").alias("_n"), txs.alias("transactions"))
    valid = F.col("reason").isNull()
    return out.select(
        "request_id", valid.alias("valid"), "reason",
        F.when(valid, F.element_at("_customers", 1)).alias("customer_id"),
        F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("n_transactions"),
        F.when(valid, F.col("transactions")).alias("transactions"))


def risk_request_validation(requests: DataFrame) -> DataFrame:
    """One row per request: valid, first failing reason, its single customer and size."""
    return parse_risk_requests(requests).select("request_id", "valid", "reason", "customer_id", "n_transactions")


def request_features(parsed: DataFrame) -> DataFrame:
    """Model inputs of each valid request from its own transactions, as array expressions.

    The snapshot is the request's latest time plus one day, so recency is 1;
    frequency counts transactions; deviation is the sample deviation (0 for
    one transaction); calendar fields are those of the latest transaction.
    """
    valid = parsed.where(F.col("valid"))
    amounts = F.transform("transactions", lambda t: t["amount"])
    n = F.size("transactions")
    total = F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    with_mean = valid.select("request_id", "customer_id", "transactions", amounts.alias("_amounts"),
                             n.alias("_n"), mean.alias("_mean"),
                             F.array_max(F.transform("transactions", lambda t: t["event_time"])).alias("_last"))
    sq = F.aggregate("_amounts", F.lit(0.0), lambda acc, x: acc + (x - F.col("_mean")) * (x - F.col("_mean")))
    std = F.when(F.col("_n") > 1, F.sqrt(sq / (F.col("_n") - 1))).otherwise(F.lit(0.0))
    recency = whole_days_between(F.col("_last"), F.col("_last") + F.expr("INTERVAL 1 DAY"))
    feats = with_mean.select(
        "request_id", "customer_id", recency.alias("recency_days"), F.col("_n").cast("bigint").alias("frequency"),
        F.col("_mean").alias("monetary_value"), std.alias("std_deviation"),
        F.hour("_last").cast("int").alias("transaction_hour"), F.month("_last").cast("int").alias("transaction_month"),
        F.weekday("_last").cast("int").alias("transaction_day_of_week"))
    numeric = ["recency_days", "frequency", "monetary_value", "std_deviation", "transaction_hour",
               "transaction_month", "transaction_day_of_week"]
    finite = F.lit(True)
    for c in numeric:
        finite = finite & _finite(F.col(c).cast("double"))
    return feats.select("*", F.coalesce(finite, F.lit(False)).alias("finite"))


def parse_woe_requests(requests: DataFrame) -> DataFrame:
    """Validate scorecard requests: four WoE fields holding finite numbers or numeric text.

    Returns ``request_id``, ``valid``, ``reason`` and one double column per
    WoE term (null unless valid).  Exact copies of a request count once.
    """
    def field(v: Column, term: str) -> Column:
        """Whether the body has the term, and its value if that is a finite number."""
        raw = F.variant_get(v, f"$.{term}", "variant")
        text = F.regexp_replace(F.try_variant_get(v, f"$.{term}", "string"), r"^\s+|\s+$", "")
        number = F.when(F.schema_of_variant(raw).rlike(NUMERIC_TYPE_PATTERN), F.try_variant_get(v, f"$.{term}", "double")).when(
            F.schema_of_variant(raw) == "STRING", F.when(text.rlike(NUMBER_TEXT_PATTERN), text.try_cast("double")))
        return F.struct(raw.isNotNull().alias("there"), _once(number, lambda x: F.when(_finite(x), x)).alias("value"))

    def read(v: Column) -> Column:
        return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.array(*[field(v, term) for term in WOE_TERMS]))

    parsed = requests.dropDuplicates(["request_id"]).select("request_id", "body", _whole_json(F.col("body"), ", ".join(f"{term}:variant" for term in WOE_TERMS)).alias("_v"))
    fields = parsed.select("request_id", F.col("body").isNull().alias("_null"), _once(F.col("_v"), read).alias("_fields"))
    reason = (F.when(F.col("_null"), F.lit(NULL_BODY))
              .when(F.col("_fields").isNull(), F.lit(BAD_JSON))
              .when(F.exists("_fields", lambda f: ~f["there"]), F.lit(MISSING_FIELD))
              .when(F.exists("_fields", lambda f: f["value"].isNull()), F.lit(NOT_A_NUMBER)))
    out = fields.select("request_id", reason.alias("reason"), "_fields")
    valid = F.col("reason").isNull()
    return out.select("request_id", valid.alias("valid"), "reason",
                      *[F.when(valid, F.get("_fields", F.lit(i))["value"]).alias(t) for i, t in enumerate(WOE_TERMS)])
