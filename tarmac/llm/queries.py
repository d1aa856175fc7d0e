"""Jobs over the corpus tables: each takes a session and the tables' folder.

Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (bpe, fill_middle, filter_audit, html_text, license_scan, line_runs, nearest,
                        packing, quality, repeated_text, shingle_join, toxicity, url_filter)
from tarmac.llm.storage import read_table

URL_RULES = [
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """A file of the public tokenizers' folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of both."""
    return bpe.encoding_digests(read_table(spark, source_dir, "documents"),
                                vocabulary or tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page, with its URL and length."""
    pages = read_table(spark, source_dir, "pages")
    texts = html_text.extract_text(pages.withColumn("page_id", F.struct("page_id", "url")),
                                   html_text.fit_block_classifier(pages))
    return texts.select("page_id.page_id", "page_id.url", "text",
                        F.length("text").cast("long").alias("n_chars"), "n_blocks")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def held_out(doc_id: str = "doc_id"):
    """Rows kept from training, a third of all, to measure classifiers on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").filter(~held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return (docs.select("doc_id", held_out().alias("held_out"),
                        toxicity.toxicity_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def repeated_text_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the strings that occur elsewhere."""
    return repeated_text.repeated_text_report(read_table(spark, source_dir, "documents"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its later copies of repeated line runs."""
    return line_runs.without_repeated_lines(read_table(spark, source_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return shingle_join.near_duplicates(read_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    return quality.judge_quality(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"),
                                  ranks or tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = read_table(spark, source_dir, "embeddings")
    return nearest.nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"))


def license_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that every document names, and where its license phrases stand."""
    found = license_scan.scan_licenses(read_table(spark, source_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["exact"])
    places = F.transform("phrases", lambda m: m["first_word"])

    def labels(matches: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove in each order, by language."""
    return filter_audit.audit_orders(filter_audit.failure_sets(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")))


def fill_in_middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training; digests of the result and the text."""
    cut = fill_middle.fill_in_middle(read_table(spark, source_dir, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))
