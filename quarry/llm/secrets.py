"""Finding leaked credentials, also those whose parts are weak alone.

Three patterns are strong enough to report by themselves.  Account names,
short passwords and service addresses are common in harmless text; each of them
is reported only when a part that completes it stands within SCOPE characters.
The parts are matched with an interval join on cells of that width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quarry.llm.tables import corpus_table
from quarry.session import materialize

SCOPE = 200

_SET = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Part:
    """A pattern, the length its value must have, and the role it plays in a credential."""

    kind: str
    pattern: str
    role: str
    least: int
    group: int = 0
    weak: str | None = None
    """Kind under which a shorter value is a weak candidate."""
    alone: bool = True


# In the order in which spans with one start are listed.
PARTS = [
    Part("assign", r"(?i:(password|passwd|secret|token|api_?key))" + _SET + r"([A-Za-z0-9+/_.=-]+)", "secret", 12, 2, weak="password"),
    Part("access", r"AKIA[A-Z0-9]+", "identifier", 18),
    Part("hex", r"[0-9a-f]{16,}", "secret", 16),
    Part("account", r"(?i:(user(?:name)?|login|client_?id))" + _SET + r"([A-Za-z0-9._@-]+)", "identifier", 3, 2, alone=False),
    Part("endpoint", r"(?:https?|ftp|sftp|ssh|ldap|amqp|redis|mysql|mongodb|postgres(?:ql)?)://[^\s\"'<>]+", "endpoint", 1, alone=False),
]
KINDS = ["assign", "access", "hex", "password", "account", "endpoint"]
LEAST_PASSWORD = 4


def _matches(text: Column, part: Part) -> Column:
    """The part's matches as (gap, size, value_size), with ``gap`` the characters since the match before.

    ``split`` cuts a text at the very matches that ``regexp_extract_all`` lists,
    so the lengths of the pieces between them give their places.
    """
    pattern = F.lit(part.pattern)
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), F.length)
    found = F.transform(F.arrays_zip(sizes.alias("size"), values.alias("value_size")),
                        lambda x, i: F.struct(F.get(pieces, i).alias("gap"), x["size"].alias("size"), x["value_size"].alias("value_size")))
    return F.when(text.rlike(part.pattern), found)


def locate_parts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered documents (number, doc_id), and their parts (number, kind, role, start, end, strong)."""
    text = F.col("text").cast("string")
    found = F.array(*(F.struct(F.lit(i).alias("part"), _matches(text, p).alias("matches")) for i, p in enumerate(PARTS)))
    # Stored, so that a number means the same row in every later step.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), "doc_id",
                                   F.filter(found, lambda x: x["matches"].isNotNull()).alias("found")))
    each = rows.select("number", F.explode("found").alias("x")).select("number", "x.part", F.posexplode("x.matches").alias("at", "m"))
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(W.partitionBy("number", "part").orderBy("at"))
    each = each.select("number", "part", "m.*", end.alias("end"))
    kind, role, keep, alone = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(False), F.lit(False)
    for i, part in enumerate(PARTS):
        here, full = F.col("part") == i, F.col("value_size") >= part.least
        kind = F.when(here, F.when(full, part.kind).otherwise(part.weak)).otherwise(kind)
        role = F.when(here, part.role).otherwise(role)
        keep = F.when(here, full | (F.lit(part.weak is not None) & (F.col("value_size") >= LEAST_PASSWORD))).otherwise(keep)
        alone = F.when(here, full & part.alone).otherwise(alone)
    return rows.select("number", "doc_id"), each.where(keep).select(
        "number", kind.alias("kind"), role.alias("role"), (F.col("end") - F.col("size")).alias("start"), "end", alone.alias("strong"))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong parts, and weak ones with a completing part at most ``scope`` characters away.

    A secret is completed by an identifier or an endpoint, and those by a secret.
    """
    near = parts.select(F.col("number").alias("other"), (F.col("role") == "secret").alias("other_secret"), F.col("start").alias("other_start"),
                        F.col("end").alias("other_end"), F.explode(F.sequence(
                            F.floor((F.col("start") - scope) / scope) - 1, F.floor((F.col("end") + scope) / scope))).alias("other_cell"))
    # In every cell it touches, as a part can be longer than the scope.
    weak = parts.where(~F.col("strong")).withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    linked = weak.join(near, (F.col("number") == F.col("other")) & (F.col("cell") == F.col("other_cell"))
                       & ((F.col("role") == "secret") != F.col("other_secret"))
                       & (F.col("other_start") <= F.col("end") + scope) & (F.col("start") <= F.col("other_end") + scope), "left_semi")
    return parts.where("strong").unionByName(linked.drop("cell").distinct())


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: spans are (start, kind, end) in characters, ordered by start, then kind.

    Null and empty texts have no spans.  Repeated rows stay repeated.
    """
    rows, parts = locate_parts(docs)
    spans = link_parts(parts, scope).select("number", F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), F.struct(
        "start", (F.array_position(F.lit(KINDS), F.col("kind"))).alias("order"), "kind", "end").alias("span"))
    every = rows.withColumn("span", F.lit(None).cast(spans.schema["span"].dataType)).unionByName(spans)
    found = every.groupBy("number").agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("spans"))
    return found.select("doc_id", "spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and digest of the spans that are strong alone, and all spans as text."""
    found = find_secrets(corpus_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def strong(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(strong(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listed(strong(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
