"""Secret scans with an incremental ledger of scanned contents.

Every version of a file is addressed by the SHA-256 of its text (its blob). The ledger says which
rule versions each blob has been scanned with and what they found. A run scans each unseen pair of
blob and rule version once, however many paths and versions share the blob, and joins the findings
back to all of them. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, and how long the part named by ``group`` must be.

    A text without any of ``hints`` cannot match, which is quick to see. Raise ``version`` when the
    pattern changes: contents scanned with an older version are then scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, ("AKIA",)),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 1, ("PRIVATE KEY-----",)),
)
#: While findings are joined to files; no column of theirs has this name.
BLOB = "__secret_scan_blob"
SPAN = "struct<start:int,kind_no:int,kind:string,end:int>"


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """All matches of a rule as an array of spans, in code points, end exclusive.

    The text between the matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    named = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(
        F.transform(F.slice(between, 1, F.size(matches)), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(named, F.length).alias("named"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(part["named"] >= rule.min_length, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.cast(f"array<{SPAN}>").alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    possible = text.rlike(rule.pattern)
    if rule.hints:
        hinted = F.lit(False)
        for hint in rule.hints:
            hinted = hinted | F.contains(text, F.lit(hint))
        possible = hinted & possible
    return F.when(possible, found).otherwise(none)


def blob_of(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_new(files: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, rules, spans) for every blob that has rule versions still to scan.

    ``ledger`` holds the rows of earlier runs; append the result to it. Null texts count as empty.
    """
    blobs = files.select(blob_of(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("content"))
    blobs = blobs.groupBy("blob").agg(F.first("content").alias("content"))
    done = F.array().cast("array<string>")
    if ledger is not None:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        blobs = blobs.join(seen, "blob", "left")
        done = F.coalesce("done", done)
    due = F.array_except(F.array(*[F.lit(r.key) for r in rules]), done)
    pending = blobs.select("blob", "content", due.alias("rules")).filter(F.size("rules") > 0)
    content = F.col("content")
    found = [_spans(content, rule, i) for i, rule in enumerate(rules)]
    if ledger is not None:
        none = F.array().cast(f"array<{SPAN}>")
        found = [F.when(F.array_contains("rules", r.key), spans).otherwise(none) for r, spans in zip(rules, found)]
    return pending.select("blob", "rules", F.concat(*found).alias("spans"))


def locate(files: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans`` to every file version: the findings of the given rule versions in its blob.

    A ledger row's findings count only where it was made with the present version of their rule. Spans are ordered
    by start, then by the order of the rules. Null texts count as empty and repeated rows each get their findings. Files without
    a finding get an empty array; an existing column ``spans`` is replaced.
    """
    version = F.create_map(*[part for r in rules for part in (F.lit(r.kind), F.lit(r.key))])
    found = (
        ledger.filter(F.size("spans") > 0)
        .select("blob", "rules", F.explode("spans").alias("span"))
        .filter(F.array_contains("rules", F.coalesce(version[F.col("span.kind")], F.lit(""))))
        .groupBy(F.col("blob").alias(BLOB))
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    marked = files.drop("spans").withColumn(BLOB, blob_of(F.col(text)))
    none = F.array().cast(f"array<{SPAN}>")
    return marked.join(found, BLOB, "left").withColumn("spans", F.coalesce("spans", none)).drop(BLOB)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans count as one."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), span["kind"], F.lit("]"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, mark)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
