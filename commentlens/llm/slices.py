"""Size-based slicing of Arrow batches, to keep task memory usage independent of value size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def slice_by_size(
    values: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices whose ``sizes`` sum to about ``target_size``, never splitting a value."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // target_size
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
    ):
        yield values[start:end]
