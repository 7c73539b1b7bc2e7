"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "Ünï ÉÉ éé\u00a0x 😀",
    "\x00\x1f",
    "?!",
    "a\x0bb\x0cc\rd",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu ren sal é ix on the"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark, rows: list[tuple[int | None, str | None]], num_partitions: int = 3
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids from 0 to ``texts`` and ``EDGE_CASE_TEXTS``, then append duplicate, null-id and very long rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (None, generate_text(-1, 90)),
        (-5, generate_text(1_000_003, 40_000)),
    ]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "odd.name"]}
    )


def read_sample_rows(data_root, table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_root / scale / f"{table_name}.parquet").to_pylist()


def lower_ascii(text: str | None) -> str:
    return "".join(
        chr(ord(char) + 32) if "A" <= char <= "Z" else char for char in text or ""
    )
