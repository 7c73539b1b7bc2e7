"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed token counts are projected into a low-dimensional space. Documents are sorted along a Hilbert
curve through that space, concatenated and split at every multiple of the sequence length.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from venuemill.jvm import estimated_bytes
from venuemill.llm.arrays import sizes_to_bounds, to_list_array, hash_integers
from venuemill.llm.hilbert import hilbert_keys
from venuemill.llm.scratch import materialize
from venuemill.llm.texts import iter_block_slices, text_bytes
from venuemill.llm.tokens import ID_BYTES, ID_TYPE, CachingEncoder

SEQUENCE_LENGTH = 4096
# Token ids are bucketed modulo this value, which distributes them evenly.
_NUM_HASHED_FEATURES = 2048
_KEY_BITS = 60
_ENCODE_BATCH_SIZE = 2**21
# Larger tasks get more encoder cache hits, so small partitions are coalesced while keeping all cores busy.
_BYTES_PER_TASK = 2**27


def compute_document_hilbert_keys(
    encoded_docs: list[bytes], dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids, independently of other documents."""
    matrix_indexes = np.arange(_NUM_HASHED_FEATURES * dimensions).reshape(
        -1, dimensions
    )
    projection = np.where(hash_integers(matrix_indexes) & 1, 1.0, -1.0)
    points = np.empty((len(encoded_docs), dimensions))
    for point, ids in zip(points, encoded_docs):
        counts = np.bincount(
            np.frombuffer(ids, ID_TYPE) % _NUM_HASHED_FEATURES,
            minlength=_NUM_HASHED_FEATURES,
        )
        point[:] = np.sqrt(counts / counts.sum()) @ projection
    # The coordinates of a projected unit vector are roughly normal, and this sigmoid approximates the normal CDF.
    quantiles = 1 / (1 + np.exp(-1.7 * points))
    bits = min(_KEY_BITS // dimensions, 20)
    return hilbert_keys((quantiles * (2**bits - 1)).astype(np.int64), bits)


def _tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, dimensions: int
) -> DataFrame:
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json.value, end_id)
            for block in iter_block_slices(batch["text"], _ENCODE_BATCH_SIZE):
                encoded_docs = encoder(batch["text"][block].to_pylist())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block],
                        "curve": compute_document_hilbert_keys(
                            encoded_docs, dimensions
                        ),
                        "doc_tokens": [len(ids) // ID_BYTES for ids in encoded_docs],
                        "ids": encoded_docs,
                    }
                )

    num_partitions = max(
        sc.defaultParallelism,
        min(estimated_bytes(documents) // _BYTES_PER_TASK, 2**31 - 1),
    )
    texts = documents.select(
        col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).coalesce(num_partitions)
    return texts.mapInArrow(
        tokenize, "doc_id bigint, curve bigint, doc_tokens bigint, ids binary"
    )


def _with_token_offsets(doc_sizes: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add ``position``, the total token count of all preceding rows. Collects only one total per range partition."""
    partitioned = materialize(
        doc_sizes.repartitionByRange(*sort_columns).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = dict(partitioned.groupBy("range").sum("doc_tokens").collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )[col("range")]
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        "position",
        partition_offset + F.sum("doc_tokens").over(running_window) - col("doc_tokens"),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill all but the last sequence.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Returns one row per piece: ``doc_id``, ``start``
    in the document, ``length``, ``ids`` as little-endian 32-bit integers, ``doc_tokens``, zero-based ``sequence_id``,
    ``offset`` in the sequence, and ``curve``, the document's Hilbert key. Token ids are shuffled only once, since
    sorting documents and computing their offsets needs only their sizes.

    Null or empty text yields only ``end_id``. Hilbert key ties are broken by document id, nulls first, so heavily
    duplicated texts are spread across tasks. Duplicate rows are packed separately. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    tokenized = _tokenize_documents(documents, tokenizer_file, end_id, dimensions)
    tokenized = materialize(tokenized.withColumn("row", monotonically_increasing_id()))
    doc_positions = _with_token_offsets(
        tokenized.drop("ids"), ["curve", "doc_id", "row"]
    ).select("row", "position")
    # Deriving the size from the ids makes Spark fetch them once per document instead of once per piece.
    last_position = f"position + length(ids) DIV {ID_BYTES} - 1"
    sequence_ids = expr(
        f"sequence(position DIV {sequence_length}, ({last_position}) DIV {sequence_length})"
    )
    pieces = tokenized.join(doc_positions, "row").withColumn(
        "sequence_id", explode(sequence_ids)
    )
    position = col("position")
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(position, sequence_start)
    length = (
        least(position + col("doc_tokens"), sequence_start + sequence_length)
        - piece_start
    )
    ids = substring(
        "ids",
        ((piece_start - position) * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    return pieces.select(
        "doc_id",
        (piece_start - position).alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve",
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids``, and its pieces' ``doc_ids`` and ``lengths``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), ID_TYPE).astype(np.int32)
        return np.pad(
            ids,
            (0, 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)),
            constant_values=pad_id,
        )

    def build_input_ids(piece_lists: pa.Array) -> pa.Array:
        sequences = [concat_and_pad(parts.as_py()) for parts in piece_lists]
        return to_list_array(
            sizes_to_bounds([len(ids) for ids in sequences]), np.concatenate(sequences)
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            arrow_udf(build_input_ids, "array<int>")("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
