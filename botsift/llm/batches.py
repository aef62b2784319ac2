"""Array helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position of each run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def run_stops(*keys: np.ndarray) -> np.ndarray:
    """Return, for each position, the exclusive end index of its run of equal keys."""
    is_start = run_starts(*keys)
    return np.append(np.flatnonzero(is_start), len(is_start))[is_start.cumsum()]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices totaling at most ``max_weight``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def flatten_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array | pa.ChunkedArray]:
    """Return the length of each list and the flattened elements."""
    return to_numpy(pc.list_value_length(lists).fill_null(0)), pc.list_flatten(lists)


def as_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from lengths and flat values. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to a byte string."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def as_matrix(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize byte strings into matrix rows. Inverse of ``as_binary``."""
    return np.frombuffer(b"".join(to_numpy(values)), dtype).reshape(len(values), -1)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a string or binary column holds about ``target_bytes`` in each."""
    for batch in batches:
        sizes = to_numpy(pc.binary_length(batch[column]).fill_null(0))
        yield from (batch[chunk] for chunk in slice_by_weight(sizes, target_bytes))


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is split across output tables."""
    pending = []
    for batch in batches:
        keys = to_numpy(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)
