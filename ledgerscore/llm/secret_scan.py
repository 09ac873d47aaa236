"""Find secrets in texts, linking the parts of a credential that lie close together.

Some strings are secrets by their form alone: values assigned to a password or
token, access key ids, long hexadecimal numbers.  Others - a short password, a
login name, a bare 40-character key, an endpoint - are common in clean text and
mean something only as parts of one credential.  Such weak candidates are joined
with the parts around them by position, and reported only if the complementary
parts are within the same scope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table, text_key, whole_rows
from ledgerscore.session import reliable_checkpoint

SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = rf"{SECRET_NAME}[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
LOGIN = r"\b(?i:user|username|login|client_id|account)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@_.-]{3,})"
BARE_KEY = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"\b(?:https?|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\x20\x09-\x0D\"'<>]+"
# kind: pattern, group whose length counts, shortest, longest, role, reported by itself
KINDS = {
    "assign": (ASSIGNED, 1, 12, None, "secret", True),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18, None, "identifier", True),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16, None, "secret", True),
    "short": (ASSIGNED, 1, 4, 11, "secret", False),
    "key": (BARE_KEY, 0, 40, None, "secret", False),
    "login": (LOGIN, 0, 1, None, "identifier", False),
    "endpoint": (ENDPOINT, 0, 1, None, "endpoint", False),
}
BASE_KINDS = [name for name, kind in KINDS.items() if kind[5]]
# Texts without any of these have no part of a credential; one pass settles most texts.
ANY_PART = (rf"{SECRET_NAME}[\"']?\x20*[:=]|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}|[A-Za-z0-9+/]{{40}}|://"
            rf"|(?i:user|username|login|client_id|account)[\"']?\x20*[:=]")
# Parts of one credential start within this many characters of each other.
SCOPE = 200
MASK = "[secret]"


def parts(docs: DataFrame) -> DataFrame:
    """All candidate parts of ``docs(doc_id, text)``: (key, kind, role, alone, start, end).

    Per kind, the leftmost non-overlapping matches.  Splitting a text at the
    pattern gives the gaps between matches, and a running sum of lengths gives
    the positions in characters, so only lengths leave the scan of the texts.
    """
    kinds = []
    text = docs["text"]
    for order, (name, (pattern, group, least, most, role, alone)) in enumerate(KINDS.items()):
        lengths = [F.transform(x, lambda s: F.length(s)) for x in (
            F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))]
        kinds.append(F.struct(
            F.lit(order).alias("kind"), F.lit(role).alias("role"), F.lit(alone).alias("alone"),
            F.lit(least).alias("least"), F.lit(most or 1 << 30).alias("most"),
            F.arrays_zip(*(x.alias(n) for x, n in zip(lengths, ("gap", "size", "counted")))).alias("found")))
    scanned = (docs.where(text.rlike(ANY_PART))
               .select(text_key(docs).alias("key"), F.explode(F.array(*kinds)).alias("k"))
               .select("key", "k.*").where(F.size("found") > 1)
               .dropDuplicates(["key", "kind"]))
    each = scanned.select("*", F.posexplode("found").alias("nth", "m"))
    upto = Window.partitionBy("key", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(upto)
    return (each.withColumn("end", end).where(F.col("m.counted").between(F.col("least"), F.col("most")))
            .select("key", "kind", "role", "alone", (F.col("end") - F.col("m.size")).alias("start"), "end"))


def linked_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The parts to report: those that are secrets by themselves, and weak ones with their complement.

    A weak secret needs an identifier within the scope, a weak identifier a
    secret, an endpoint both.  The join goes by text and by cell of ``scope``
    characters, so a part only meets the few that fit around it.
    """
    cell = F.floor(F.col("start") / scope)
    weak = found.where("not alone").withColumn("cell", cell)
    around = found.where("role != 'endpoint'").select(
        F.col("key").alias("_key"), F.col("role").alias("_role"), F.col("start").alias("_start"),
        F.explode(F.array(cell - 1, cell, cell + 1)).alias("_cell"))
    near = (F.col("key") == F.col("_key")) & (F.col("cell") == F.col("_cell")) \
        & (F.abs(F.col("start") - F.col("_start")) <= scope) & (F.col("role") != F.col("_role"))
    complete = (weak.join(around, near).groupBy("key", "kind", "role", "start", "end")
                .agg(F.count_distinct("_role").alias("roles"))
                .where("roles = if(role = 'endpoint', 2, 1)"))
    columns = ["key", "kind", "start", "end"]
    return found.where("alone").select(columns).unionByName(complete.select(columns))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets of each distinct ``(doc_id, text)``: (key, spans), sorted by start and kind.

    ``spans`` holds structs of start, kind (index into ``KINDS``) and end, in
    characters, end exclusive.  Texts without a finding have no row, null and
    empty ones among them.
    """
    found = reliable_checkpoint(parts(docs))
    return (linked_parts(found, scope).groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", text_key(docs).alias("key")).join(find_secrets(docs), "key", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    base = F.filter(spans, lambda s: s["kind"] < len(BASE_KINDS))
    counts = [F.size(F.filter(spans, _of_kind(i))).cast("long").alias(f"n_{name}") for i, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = MASK, scope: int = SCOPE) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by one mask."""
    joined = whole_rows(docs, text_key(docs).alias("key")).join(find_secrets(docs, scope), "key", "left")
    text = F.col("row.text")

    def hide(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["upto"] + 1, F.greatest(span["start"].cast("int") - done["upto"], F.lit(0)))
        return F.struct(
            F.when(span["start"] >= done["upto"], F.concat(done["pieces"], F.array(gap, F.lit(mask))))
            .otherwise(done["pieces"]).alias("pieces"),
            F.greatest(done["upto"], span["end"].cast("int")).alias("upto"))

    begin = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("upto"))
    masked = F.aggregate("spans", begin, hide, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.substring(text, done["upto"] + 1, F.length(text))))
    clean = F.when(F.col("spans").isNull(), text).otherwise(masked)
    return joined.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
