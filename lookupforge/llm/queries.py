"""The operators over a folder of corpus tables, with the settings for production.

Each takes a session and the folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as ``<name>.parquet``. Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookupforge.llm import (bpe, contamination, language, license_scan, main_text, near_duplicates, personal_data, quality,
                             token_alignment, token_counts, token_files, url_filter)

#: Follows each document in token files.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-equal texts, and whether it is the one to keep."""
    return near_duplicates.find_near_duplicates(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it passes all rules."""
    return quality.judge(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to use each page, by its URL alone.

    A labelled page is bad if its quality is 0 or it is toxic.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.cast("int").alias("bad"))
    return url_filter.judge_urls(table(spark, folder, "pages"), labels)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length in tokens, and whether it exceeds a context of 1024."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file())


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(), "decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and reads each document back from them."""
    return token_files.read_token_files(
        token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file(), END_OF_DOCUMENT))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.score_alignments(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text, learnt from four fifths of the labelled documents."""
    documents = table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0)
    model = language.fit_languages(documents.where(~F.col("held_out")), "lang")
    return language.identify(documents.select("doc_id", "held_out", "text"), model).drop("text")
