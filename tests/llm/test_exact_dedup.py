from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import (
    create_documents_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import Tables, assert_same_rows
from venuemill.llm.exact_dedup import find_exact_duplicates
from venuemill.llm.queries import exact_duplicate_groups
from venuemill.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from venuemill.session import session_settings


def expected_groups(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        group_fields = {
            "keep_id": keep_id,
            "group_size": len(ids),
            "text_sha256": sha256(text.encode()).hexdigest(),
        }
        yield from (
            {"doc_id": doc_id, "kept": i == ids.index(keep_id), **group_fields}
            for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions_and_arrow_batches(
    spark, any_scale, keep, choose
):
    prefix = generate_text(0, 60)
    texts = [
        *["Hot copy", "HOT COPY"] * 60,
        *(f"{prefix} {i % 25}" for i in range(60)),
        "É",
        "é",
        "a ",
        "a",
    ]
    rows = [*with_edge_case_rows(texts), (None, "hot copy")]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups_df = find_exact_duplicates(
            with_conflicting_columns(
                create_documents_df(spark, rows), "content kept run position"
            ),
            keep,
        )
    assert_same_rows(groups_df, list(expected_groups(rows, choose)))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    tables = Tables(spark, data_root / "sf0.01")
    assert_same_rows(
        tables.result(exact_duplicate_groups), tables.sql(EXACT_DUPLICATE_GROUPS)
    )
