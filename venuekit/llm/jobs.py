"""Runnable jobs: each applies one text operator to a whole stored table.

Every function takes a session and the folder with the input tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuekit.llm import (
    bpe, class_lm, decontamination, fill_in_middle, language_id, line_dedup, quality, repeated_text, secret_scan, simhash, url_filter,
)
from venuekit.llm.url_filter import UrlRule
from venuekit.session import materialize
from venuekit.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

#: Which sites to take pages from; the longest fitting rule decides.
SITE_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
#: Kinds of secrets that every scan reports in columns of their own.
COUNTED_SECRETS = ("assign", "access", "hex")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def bit_string_hex(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    The digests tell at a glance whether two runs or two tokenizer versions agree on a document.
    """
    vocabulary = vocabulary_file or default_vocabulary()
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    decoded = bpe.decode(encoded, vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word SimHash fingerprints are linked within four bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", bit_string_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its word statistics and its distance to the languages of the corpus."""
    return quality.judge(read_table(spark, folder, "documents"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, scanning each distinct text once."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = materialize(secret_scan.scan_new(documents), "secrets")
    located = secret_scan.locate(documents, ledger)
    counts = [F.size(spans_of(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_SECRETS]
    digest = F.sha2(span_list(spans_of(*COUNTED_SECRETS)).cast("binary"), 256)
    return located.select("doc_id", *counts, digest.alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from profiles learned on three quarters of them.

    The held-out quarter, chosen by a checksum of the id, shows how well it works.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", language_id.remainder(F.col("doc_id"), 4) == 2)
    profiles = language_id.learn_profiles(documents.filter(~F.col("held_out")))
    return language_id.identify(documents.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide for every stored page whether its site is to be used."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a class-based language model learned on nine tenths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    documents = documents.withColumn("held_out", language_id.remainder(F.col("doc_id"), 10) == 0)
    model = class_lm.train(documents.filter(~F.col("held_out")))
    return class_lm.score(documents, model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document that contains a benchmark item: one row per document and item."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.mark_leaks(documents, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaked"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all text that repeats over 200 bytes or more, and digest what is left of every document."""
    cleared = repeated_text.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cleared.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training, restore them, and digest both."""
    changed = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    original = fill_in_middle.restored(F.col("text"), F.col("fim.form"))
    return changed.select(
        "doc_id",
        F.col("fim.units").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original.cast("binary"), 256).alias("restored_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents share from all but one, and digest what stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(documents.withColumn("n_lines", line_dedup.count_lines(F.col("text"))))
    kept_text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(kept_text.cast("binary"), 256).alias("kept_sha256"))
