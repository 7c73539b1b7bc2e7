"""Queries that run the operators on a folder of Parquet tables, each as ``(spark, folder) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from venuemill.llm.decontamination import find_contamination
from venuemill.llm.exact_dedup import find_exact_duplicates
from venuemill.llm.language_id import identify_languages, train_language_filters
from venuemill.llm.language_model import score_documents
from venuemill.llm.packing import pack_documents
from venuemill.llm.quality import score_quality, train_quality_model
from venuemill.llm.simhash import near_duplicates
from venuemill.llm.substring_dedup import remove_duplicate_substrings

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packing_manifest(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token ids.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(documents, tokenizer_file, end_id=END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability and perplexity, holding out one seventh of the documents from training."""
    return score_documents(read(spark, folder, "documents"), ~in_fold(2, 7))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag, using a model trained on the unlabelled corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return score_quality(documents, train_quality_model(documents)).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is duplicated anywhere in the corpus, and a hash of the deduplicated text.

    ``n_repeated_words`` counts the words in duplicate passages of over 50 words, even those too short to be removed.
    """
    return remove_duplicate_substrings(
        read(spark, folder, "documents"), report_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        expr(
            "aggregate(word_spans, 0L, (words, span) -> words + span.end - span.start) AS n_repeated_words"
        ),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and hash of the matched item ids."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(documents, read(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read(spark, folder, "documents").withColumn("held_out", in_fold(1, 3))
    filters = train_language_filters(documents.filter("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), filters
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(read(spark, folder, "documents")).withColumn(
        "fingerprint", hex_fingerprint
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(read(spark, folder, "documents"), keep="largest")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(read(spark, folder, "documents"))
