"""The operators applied to the tables of a data folder: ``documents`` (doc_id, text, ...),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html).

Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import (
    collocations,
    decontamination,
    hard_negatives,
    html_text,
    lattice_dedup,
    line_dedup,
    packing,
    rule_quality,
    simhash_dedup,
    suffix_dedup,
    token_files,
    url_filter,
)

TOKENIZER = "word_bpe_49k.json"
#: Documents that score less are of poor quality.
LEAST_QUALITY = 0.3
#: Hosts, with the start of the path, whose pages are wanted or unwanted.
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _held_out() -> Column:
    """A fifth of the documents, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> rule_quality.RuleEnsemble:
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    return rule_quality.fit_rules(spark, docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was kept out of the fitting."""
    docs = _table(spark, data_dir, "documents")
    scored = rule_quality.score_documents(docs, quality_model(spark, docs, data_dir))
    predicted = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted.alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document or line has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(spark, docs).withColumn("n_chars", F.length("text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.benchmark_matches(spark, docs, benchmark)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash_dedup.near_duplicate_groups(spark, _table(spark, data_dir, "documents"), shingle=4, radius=4)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir), end_id=0, size=2048)


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and list what is read back from them."""
    docs = _table(spark, data_dir, "documents")
    files = token_files.write_token_files(spark, docs, tokenizer_file(tokenizer_dir), end_id=2)
    return token_files.read_token_files(files)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by the links of its host."""
    return url_filter.judge_urls(spark, _table(spark, data_dir, "pages"), ALLOWED, BLOCKED)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near duplicates each vector has, and the group they form."""
    return lattice_dedup.near_vectors(spark, _table(spark, data_dir, "embeddings"), cosine=0.9)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stays once every string of 400 bytes that occurs again is removed."""
    cut = suffix_dedup.without_repeats(spark, _table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(spark, _table(spark, data_dir, "documents"), least=30, top=2000)


def hard_negative_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for a fiftieth of the vectors. A seventh of all labels are moved on by one
    first, so that near copies with different labels occur."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(spark, vectors, F.col("vec_id") % 50 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
