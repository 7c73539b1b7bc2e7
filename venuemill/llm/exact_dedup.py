"""Sort-based exact deduplication on full document text."""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    min_by,
    monotonically_increasing_id,
    sha2,
    substring,
)

from venuemill.llm.scratch import materialize
from venuemill.llm.texts import map_texts
from venuemill.operators.joins import lookup_join

# Length of the text prefix used for range partitioning. Limits the size of the sample used to choose the boundaries.
_SPLITTER_BYTES = 64
_RUNS_SCHEMA = "doc_id bigint, text_sha256 string, keep_id bigint, group_size bigint, kept boolean, run bigint, content binary"


def _lower_case(texts: list[bytes]) -> pa.Array:
    return pa.array([text.lower() for text in texts], pa.binary())


def _group_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group runs of identical texts within each sorted batch.

    The first and last runs of a batch may continue in another batch or partition. Their rows have ``run`` set to the
    position of the run's first row, and that row retains its text so the runs can be compared and merged later.
    """
    for batch in batches:
        content = batch["content"]
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)[run_ids]
        is_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_sha256": batch["text_sha256"],
                "keep_id": batch["doc_id"].take(run_starts),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_run_start,
                "run": batch["position"].take(
                    pa.array(run_starts, mask=~is_boundary_run)
                ),
                "content": content.take(
                    pa.array(run_starts, mask=~(is_boundary_run & is_run_start))
                ),
            }
        )


def _merge_boundary_runs(boundary_df: DataFrame) -> DataFrame:
    """Merge runs of the same text that were split across partition or batch boundaries."""
    run_starts_df = boundary_df.filter("kept")
    groups_df = run_starts_df.groupBy("content").agg(
        F.min("run").alias("first_run"),
        min_by("keep_id", "run").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    runs_df = lookup_join(
        run_starts_df.select("run", "content"), groups_df, ["content"], "inner"
    ).drop("content")
    merged_df = boundary_df.select("run", "doc_id", "text_sha256", "kept").join(
        runs_df, "run"
    )
    return merged_df.withColumn("kept", col("kept") & (col("run") == col("first_run")))


def find_exact_duplicates(
    documents_df: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and select one id to keep per group.

    The normalized texts are range partitioned, and Spark's external sort makes duplicates adjacent. Adjacent texts
    are compared in full, so hash collisions cannot cause false matches. Texts with the same prefix are ordered by
    digest and duplicates by id, so neither shared boilerplate nor a large duplicate group causes partition skew.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the digest
    of the normalized text). Null text is treated as empty. Duplicate rows are counted individually, and exactly one
    row per group is marked ``kept``. A null id is kept only if its group has no non-null id. Other columns are
    ignored, and empty input produces empty output.
    """
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]("doc_id")
    normalized_df = documents_df.select(
        col("doc_id").cast("bigint"), map_texts(_lower_case, "binary").alias("content")
    )
    content_keys = [substring("content", 1, _SPLITTER_BYTES), "text_sha256"]
    sorted_df = (
        normalized_df.withColumn("text_sha256", sha2("content", 256))
        .repartitionByRange(*content_keys, id_order)
        .sortWithinPartitions(*content_keys, "content", id_order)
        .withColumn("position", monotonically_increasing_id())
    )
    runs_df = materialize(sorted_df.mapInArrow(_group_sorted_runs, _RUNS_SCHEMA))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return (
        runs_df.filter("run IS NULL")
        .select(columns)
        .union(_merge_boundary_runs(runs_df.filter("run IS NOT NULL")).select(columns))
    )
