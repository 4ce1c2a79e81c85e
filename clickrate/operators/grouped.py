"""Per-key Python steps run one call per partition, not one call per key.

``applyInPandas`` pays a fixed cost for every group, which dominates when
groups are small and many (one per IP).  Here rows are hashed by key and
sorted within partitions; ``mapInPandas`` then walks the key boundaries of
each Arrow batch with numpy.  A key cut by a batch boundary is held back and
joined to the next batch, so every key is processed once with all its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def key_slices(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of each run of equal keys in a sorted array."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.concatenate([[0], cuts])
    ends = np.concatenate([cuts, [len(keys)]])
    return zip(starts.tolist(), ends.tolist())


def map_sorted_groups(
    df: DataFrame,
    key: str,
    run: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    order: list[str] | None = None,
) -> DataFrame:
    """Apply ``run`` to chunks of whole keys: hash by ``key``, sort, ``mapInPandas``.

    ``run`` gets a frame sorted by ``key`` (then ``order``) holding complete
    keys only, and returns output rows for them.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in frames:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            tail = (pdf[key] == pdf[key].iloc[-1]).to_numpy()
            carry = pdf[tail]
            if (~tail).any():
                yield run(pdf[~tail])
        if carry is not None and len(carry):
            yield run(carry)

    sorted_rows = df.repartition(key).sortWithinPartitions(key, *(order or []))
    return sorted_rows.mapInPandas(batches, schema)
