"""Pipeline that turns raw documents into packed training sequences. This module is part of ``venuemill.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. The filtering stages return the retained rows unchanged, preserving all input columns. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from venuemill.llm.decontamination import find_contamination
from venuemill.llm.exact_dedup import find_exact_duplicates
from venuemill.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_filters,
)
from venuemill.llm.queries import packing_manifest, read
from venuemill.llm.scratch import materialize
from venuemill.llm.simhash import near_duplicates
from venuemill.operators.grouping import keep_first

# Minimum fraction of a text's n-grams that the top-scoring language must match. Below it, the language is unknown.
MIN_LANGUAGE_SCORE = 0.2


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the full row in ``original`` to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _select_surviving_docs(docs: DataFrame, retained_df: DataFrame) -> DataFrame:
    matched_df = _wrap_original_row(docs).join(
        retained_df.select("doc_id"), "doc_id", "left_semi"
    )
    return keep_first(matched_df, ["doc_id"], [desc("text")]).select("original.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. Unlabelled documents are classified like any other, so all rows
    are dropped if no document has a label.
    """
    predictions_df = identify_languages(
        _wrap_original_row(docs), train_language_filters(docs)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return predictions_df.filter(is_known).select("original.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the largest id in each group.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    """
    return _select_surviving_docs(
        docs, find_exact_duplicates(docs, keep="largest").filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    """
    components_df = near_duplicates(docs, shingle_words=3, max_distance=3)
    return _select_surviving_docs(docs, components_df.filter("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words. Null and empty texts are kept."""
    contamination_df = find_contamination(
        _wrap_original_row(docs), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("NOT contaminated").select("original.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into training sequences. Returns one row per document piece."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
