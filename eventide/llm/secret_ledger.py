"""Find secrets in every version of every document, scanning each distinct text once per rule version.

A text's SHA-256 is its address. The ledger, a Parquet folder, says which
addresses were scanned under which version of the rules and where secrets lie
in them. A scan reads only texts whose address and rule version the ledger
lacks, appends what it finds, and joins findings back to all documents that
hold the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")
#: Raise it with every change of RULES, so all texts are scanned anew.
RULES_VERSION = 1
LEDGER_SCHEMA = "blob string, rules int, kind string, start bigint, end bigint"


def matches(text: Column, rule: Rule) -> Column:
    """An array with, for each match in turn, the code points since the last one, its own, and whether it counts."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    found = F.zip_with(
        F.zip_with(F.split(text, rule.pattern), whole, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
        checked, lambda m, c: F.struct(F.lit(rule.kind).alias("kind"), m["gap"].alias("gap"), m["size"].alias("size"),
                                       (F.length(c) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), F.filter(found, lambda m: m["size"].isNotNull()))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """Ledger rows for ``(blob, text)`` rows: one for each finding, and one without a kind for each blob."""
    none = F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).alias("gap"), F.lit(0).alias("size"),
                            F.lit(True).alias("counts")))
    found = [F.coalesce(matches(F.col("text"), r), F.slice(none, 1, 0)) for r in rules]
    rows = blobs.select("blob", F.posexplode(F.concat(none, *found)).alias("place", "m"))
    before = Window.partitionBy("blob", "m.kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before)
    return rows.select("blob", F.lit(version).alias("rules"), "m.kind", (end - F.col("m.size")).alias("start"),
                       end.alias("end"), "m.counts").where("counts").drop("counts")


def address(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, blob, text)``; null texts count as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, begun empty if there is none."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def update_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan texts that the ledger hasn't seen under this rule version; returns the ledger's rows of that version.

    Copies of a text are merged before they are shuffled, so a text that many
    documents hold moves and is scanned once.
    """
    spark = docs.sparkSession
    seen = open_ledger(spark, path).where((F.col("rules") == version) & F.col("kind").isNull()).select("blob")
    blobs = address(docs, id_col, text_col).groupBy("blob").agg(F.first("text").alias("text"))
    scan(blobs.join(seen, "blob", "left_anti"), rules, version).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("rules") == version)


def spans_by_text(docs: DataFrame, ledger: str, rules: tuple[Rule, ...], version: int, id_col: str, text_col: str) -> DataFrame:
    """``(blob, secrets)`` for the texts of ``docs`` and of earlier runs that hold secrets."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = update_ledger(docs, ledger, rules, version, id_col, text_col).where("kind is not null").distinct()
    span = F.struct("start", F.array_position(kinds, F.col("kind")).alias("rank"), "end", "kind")
    found = found.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("found"))
    return found.select("blob", F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                        s["end"].alias("end"))).alias("secrets"))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs``, with ``secrets`` an array of kind, start and end.

    Spans are in code points, end exclusive, sorted by start, then by the order
    of ``rules``; without findings the array is empty. Null texts count as
    empty, repeated rows are answered one by one, other columns are ignored.
    """
    found = spans_by_text(docs, ledger, rules, version, id_col, text_col)
    none = F.array().cast(found.schema["secrets"].dataType)
    return address(docs, id_col, text_col).select("doc_id", "blob").join(found, "blob", "left").select(
        "doc_id", F.coalesce("secrets", none).alias("secrets"))


def join_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with a mark in place of each span; where spans overlap, one mark covers them all."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done, span):
        gap = F.substr(text, (done["at"] + 1).cast("int"), F.greatest(F.lit(0), span["start"] - done["at"]).cast("int"))
        mark = F.when(span["start"] >= done["at"], F.concat(gap, F.lit("[SECRET]"))).otherwise(F.lit(""))
        return F.struct(F.concat(done["out"], mark).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def redact_documents(docs: DataFrame, ledger: str, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The rows and columns of ``docs``, with secrets marked out of the texts and ``length_col`` brought up to date."""
    found = spans_by_text(docs, ledger, RULES, RULES_VERSION, "doc_id", text_col)
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"))
    clean = F.when(F.col("secrets").isNotNull(), redact(F.col(f"row.{text_col}"), F.col("secrets"))).otherwise(F.col(f"row.{text_col}"))
    rows = rows.join(found, "blob", "left").select("row", "secrets", clean.alias("clean"))
    new = {text_col: F.col("clean"), length_col: F.when(F.col("secrets").isNotNull(), F.length("clean").cast("bigint"))
           .otherwise(F.col(f"row.{length_col}")) if length_col in docs.columns else None}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def secret_scan(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base findings, and all spans.

    Give the ``ledger`` of an earlier run to scan only new texts.
    """
    docs = spark.read.parquet(table_path(base, "documents"))
    found = find_secrets(docs, ledger or f"{run_folder(spark, 'secrets')}/ledger")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    basic = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(join_spans(basic), 256).alias("base_sha256"), join_spans(F.col("secrets")).alias("spans"))
