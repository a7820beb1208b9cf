"""Approximate nearest neighbour search over sparse, non-negative vectors by cosine similarity.

Similar vectors share their highest-weighted features. Each vector gets several sort keys, each a
permutation of those features. The sorted rows are split into equal-sized blocks, and each block is
searched exhaustively. In a denser dataset the vectors in a block share more features, so the cost
stays linear in the number of vectors even if most of them share one feature.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    get,
    posexplode,
    sort_array,
    struct,
)

from brokerlake.operators.lineage import materialize
from brokerlake.operators.ordering import number_rows
from brokerlake.session import shuffle_partitions

# Each tuple defines one sort key, as indices into a vector's features in descending weight order.
_ORDERINGS = ((0, 1, 2), (1, 0, 2), (2, 0, 1), (0, 2, 1))
_FEATURES_PER_STEP = 1024


def nearest_neighbours(weights: DataFrame, k: int, block_size: int = 1024) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``item``, ``place``, ``neighbour``, ``similarity``.

    ``weights`` has one row per string ``item`` and ``feature``, with a positive ``weight``. The
    cosine similarities are exact; only the selection of neighbours is approximate.
    """
    if block_size < 2 * len(_ORDERINGS) * (k + 1):
        raise ValueError(
            f"Blocks of {block_size} cannot be relied on to hold {k} neighbours."
        )
    entries = sort_array(collect_list(struct("weight", "feature")), asc=False)
    vectors = materialize(weights.groupBy("item").agg(entries.alias("entries")))
    num_keyed_rows = vectors.count() * len(_ORDERINGS)
    num_blocks = max(-(-num_keyed_rows // block_size), 1)

    sort_keys = (
        array(*(get("entries.feature", rank) for rank in ranks)) for ranks in _ORDERINGS
    )
    keyed = vectors.select(
        "item", "entries.feature", "entries.weight", explode(array(*sort_keys))
    )
    ordered = number_rows(keyed, [], ["col", "item"])
    block_id = floor((col("position") - 1) / max(num_keyed_rows, 1) * num_blocks)
    num_partitions = min(num_blocks, shuffle_partitions(weights.sparkSession))
    block_neighbours = (
        ordered.select(block_id.alias("block"), "item", "feature", "weight")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            _make_block_search(k), "item string, neighbour string, similarity double"
        )
    )

    candidate = struct((-col("similarity")).alias("rank"), "neighbour", "similarity")
    pairs = block_neighbours.groupBy("item", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    top_k = pairs.groupBy("item").agg(
        F.slice(sort_array(collect_list(candidate)), 1, k).alias("best")
    )
    exploded = top_k.select("item", posexplode("best"))
    return exploded.select(
        "item", (col("pos") + 1).alias("place"), "col.neighbour", "col.similarity"
    )


def _make_block_search(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build an ``applyInArrow`` function that finds each item's top ``k`` neighbours within a block."""

    def search_block(block: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(block["item"].to_numpy(), return_index=True)
        items = block.take(unique_indices)
        features = items["feature"].combine_chunks()
        row_indices = features.value_parent_indices().to_numpy()
        col_indices = features.flatten().dictionary_encode().indices.to_numpy()
        values = items["weight"].combine_chunks().flatten().to_numpy()

        dot_products = np.zeros((len(items), len(items)))
        for start in range(0, col_indices.max() + 1, _FEATURES_PER_STEP):
            mask = (col_indices >= start) & (col_indices < start + _FEATURES_PER_STEP)
            dense = np.zeros((len(items), col_indices[mask].max() - start + 1))
            dense[row_indices[mask], col_indices[mask] - start] = values[mask]
            dot_products += dense @ dense.T
        squared_norms = dot_products.diagonal()
        similarities = np.minimum(
            dot_products / np.sqrt(np.outer(squared_norms, squared_norms)), 1.0
        )
        np.fill_diagonal(similarities, -np.inf)

        num_neighbours = min(k, len(items) - 1)
        neighbour_indices = np.argpartition(-similarities, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        item_indices = np.repeat(np.arange(len(items)), num_neighbours)
        return pa.table(
            {
                "item": items["item"].take(item_indices),
                "neighbour": items["item"].take(neighbour_indices),
                "similarity": similarities[item_indices, neighbour_indices],
            }
        )

    return search_block
