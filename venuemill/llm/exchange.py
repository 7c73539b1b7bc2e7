"""Joins that batch keys into arrays, for cases where shuffling one row per key is too expensive.

Each data block (the requester, in column ``asker``) sends one row to every shard that owns some of its keys. The owner
records each key's slot among its own keys and later responds with value-only arrays in request order. A block sends
each key only once, so frequent keys do not cause skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venuemill.llm.arrays import (
    sizes_to_bounds,
    flatten_lists,
    to_list_array,
    pack_indexes,
    run_start_mask,
    unpack_indexes,
)

ROUTES_SCHEMA = "askers array<bigint>, bounds array<int>, slots binary"
ROUTE_COLUMNS = ("askers", "bounds", "slots")


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each 63-bit hash. Shards are key ranges, so sorted keys are also sorted by shard."""
    return (keys >> 32) * num_shards >> 31


def build_requests(
    requester_id: int, owners: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Build one request row per distinct owner, with its slice of each array. ``owners`` must be sorted."""
    starts = np.flatnonzero(run_start_mask(owners))
    columns = {
        name: to_list_array(np.append(starts, len(owners)), array)
        for name, array in values.items()
    }
    return pa.record_batch(
        {
            "owner": owners[starts],
            "asker": np.full(len(starts), requester_id),
            **columns,
        }
    )


def gather_requests(
    requests: pa.Table, list_column: str, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Deduplicate the requested keys and build the routing metadata for the responses.

    Returns an index into ``keys`` for each distinct key in sorted order, each key's slot among the distinct keys, and
    the ``ROUTES_SCHEMA`` fields. ``keys`` must align with the flattened elements of ``requests[list_column]``.
    """
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    slots = np.empty(len(keys), np.int32)
    slots[order] = np.cumsum(is_run_start) - 1
    bounds = sizes_to_bounds(
        pc.list_value_length(requests[list_column]).to_numpy()
    ).astype(np.int32)
    return (
        order[is_run_start],
        slots,
        {
            "askers": requests["asker"].to_numpy(),
            "bounds": bounds,
            "slots": pack_indexes(slots),
        },
    )


def sum_by_slot(slots: np.ndarray, counts: np.ndarray, num_slots: int) -> np.ndarray:
    totals = np.zeros(num_slots, np.int64)
    np.add.at(totals, slots, counts.astype(np.int64))
    return totals


def build_lookup_responses(
    shard: pa.Table | pa.RecordBatch, **values: np.ndarray
) -> pa.Table:
    """Build one response row per requester, with the values for the keys it requested.

    ``shard`` must be a single row with ``owner`` and the ``ROUTES_SCHEMA`` columns.
    """
    requester_ids = flatten_lists(shard["askers"])
    bounds = flatten_lists(shard["bounds"])
    slots = unpack_indexes(shard["slots"])
    columns = {
        name: to_list_array(bounds, array[slots]) for name, array in values.items()
    }
    return pa.table(
        {
            "asker": requester_ids,
            "owner": pa.repeat(shard["owner"][0], len(requester_ids)),
            **columns,
        }
    )
