"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit
decreasing. Bins that reach the fill threshold are final. The others become the items of the next
level, which has fewer groups. This repeats until one group remains or a level merges no bins.
"""

import bisect
import collections
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spokecast.operators.skew import hint_join_strategy
from spokecast.sources.tables import materialize

ITEMS_PER_GROUP = 25_000
FILL_THRESHOLD = 0.995


def pack(
    pieces: DataFrame,
    capacity: int,
    items_per_group: int = ITEMS_PER_GROUP,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece ``(doc_id, piece, length, ...)``.

    Pieces in a sequence are contiguous from offset 0. Ties in length are broken by
    ``(doc_id, piece)``, which must be unique, so the result does not depend on partitioning.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and others are passed through.
    Empty input produces empty output. A length outside 1 to ``capacity`` raises an error.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    keys = ["doc_id", "piece"]
    num_groups = math.ceil(pieces.count() / items_per_group)
    level = assignments = _pack_level(pieces, keys, max(num_groups, 1), capacity)
    while num_groups > 1:
        underfull_bins = level.filter(
            (col("offset") == 0) & (col("fill") < fill_threshold * capacity)
        )
        items = underfull_bins.selectExpr("sequence_id AS item", "fill AS length")
        min_length = items.agg(F.min("length")).first()[0] or capacity
        items = items.filter(col("length") + min_length <= capacity)
        num_groups = math.ceil(items.count() / items_per_group)
        level = _pack_level(items, ["item"], max(num_groups, 1), capacity)
        merges = level.filter("offset > 0").selectExpr(
            "item AS sequence_id", "sequence_id AS host", "offset AS shift"
        )
        if merges.isEmpty():
            break
        assignments = assignments.join(
            hint_join_strategy(merges), "sequence_id", "left"
        ).selectExpr(
            *keys,
            "coalesce(host, sequence_id) AS sequence_id",
            "offset + nvl(shift, 0) AS offset",
        )
    return pieces.join(
        hint_join_strategy(assignments.select(*keys, "sequence_id", "offset")), keys
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows ``(sequence_id, doc_ids, lengths, ids)``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bin ids and offsets."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = collections.defaultdict(list)
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        idx = bisect.bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            free_size, bin_id = capacity, num_bins
            num_bins += 1
        else:
            free_size = free_sizes[idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            bisect.insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_level(
    items: DataFrame, keys: list[str], num_groups: int, capacity: int
) -> DataFrame:
    """Pack one level, returning each item's keys, ``sequence_id``, ``offset`` and bin ``fill``.

    When the items are bins from an earlier level (keyed by ``item``), a merged bin reuses the id
    of its first item.
    """

    def pack_group(group_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), *((key, "ascending") for key in keys)]
        )
        lengths = rows["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins, offsets = best_fit(lengths.tolist(), capacity)
        if keys == ["item"]:
            sequence_ids = rows["item"].to_numpy()[offsets == 0][bins]
        else:
            sequence_ids = group_key[0].as_py() << 32 | bins
        fills = np.bincount(bins, lengths).astype(np.int64)[bins]
        assignments = {"sequence_id": sequence_ids, "offset": offsets, "fill": fills}
        return pa.table({key: rows[key] for key in keys} | assignments)

    bucketed = items.select(
        *keys, "length", pmod(xxhash64(*keys), lit(num_groups)).alias("group")
    )
    schema = f"{items.select(*keys).schema.toDDL()}, sequence_id long, offset long, fill long"
    return materialize(
        bucketed.groupBy("group").applyInArrow(pack_group, schema), "packing"
    )
