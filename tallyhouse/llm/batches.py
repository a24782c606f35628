"""Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def values_of(array: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate over an Arrow array, materializing one Python object at a time."""
    return (scalar.as_py() for scalar in array)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the record batches as a dictionary."""
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(values_of, batch.columns)):
            yield dict(zip(names, values))


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], max_weight: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks of up to ``max_weight``; a heavier item gets its own."""
    chunk, chunk_weight = [], 0
    for item in items:
        item_weight = weight_fn(item)
        if chunk and chunk_weight + item_weight > max_weight:
            yield chunk
            chunk, chunk_weight = [], 0
        chunk.append(item)
        chunk_weight += item_weight
    if chunk:
        yield chunk


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
