"""Turn stored documents into token sequences for training, in five stages.

Each stage takes all that the stage before it kept, as a table. The first four return the columns of
``documents``; the last one has tokens in place of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.llm import bpe, decontamination, language_id, secret_scan, simhash
from venuekit.llm.jobs import default_vocabulary
from venuekit.operators.dedup import first_per_group
from venuekit.session import materialize
from venuekit.sources.tables import read_table

def packed(docs: DataFrame) -> DataFrame:
    """Texts with all other columns in one, so that no operator meets a column with the name of one of its own."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("__document"))


def unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns as they were before ``packed``, or as given in ``changed``."""
    own = {c: F.col("text") if c == "text" else F.col(f"__document.`{c}`") for c in columns}
    return docs.select(*[column.alias(c) for c, column in (own | changed).items()])


#: Texts less like their nearest language than this are in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.25


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or far from every language; fill in missing languages.

    Languages are learned from the labelled documents. Without any label nothing can be told and all documents stay. Null and
    empty texts have no letter; repeated rows are judged alike.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs
    found = language_id.identify(packed(docs), profiles)
    known = found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return unpacked(known, docs.columns, lang=F.coalesce("__document.lang", "lang_pred"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows repeated under one id the one whose text sorts first stays. Rows without an id cannot be told apart and all stay.
    """
    identified = docs.filter(F.col("doc_id").isNotNull())
    groups = simhash.near_duplicate_groups(identified, shingle_words=4, max_bits=4)
    copies = materialize(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copies")
    rest = docs.join(copies, "doc_id", "left_anti")
    repeated = materialize(identified.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    once = rest.join(repeated, "doc_id", "left_semi")
    once = first_per_group(once, ["doc_id"], ["text", *(c for c in docs.columns if c not in ("doc_id", "text"))])
    return rest.join(repeated, "doc_id", "left_anti").union(once).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the stored benchmark; null and empty texts contain none."""
    marked = decontamination.mark_leaks(packed(docs), read_table(spark, sf_dir, "benchmark"))
    return unpacked(marked.filter(F.size("leaked") == 0), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind; all documents stay, null texts and repeated rows included."""
    ledger = materialize(secret_scan.scan_new(docs), "secrets")
    located = secret_scan.locate(packed(docs), ledger)
    clean = located.withColumn("text", secret_scan.redact(F.col("text"), F.col("spans")))
    changed = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("__document.n_chars"))
    return unpacked(clean, docs.columns, n_chars=changed)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, from which it can be decoded, and their number; null texts have none."""
    encoded = bpe.encode(docs, default_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written as Parquet before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
