"""NumPy and Arrow helpers for executor-side code, mostly for variable-length rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_MAX_SLICE_ROWS = 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    return ranges(np.zeros(len(lengths), np.int64), lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts whenever any key changes."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    values = np.sort(values)
    return values.take(run_starts(values))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of non-negative integer keys.

    When each key and its index can be packed into one int64, this uses a plain sort, which is
    several times faster than `np.unique`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    sort_keys = keys << index_bits
    sort_keys |= np.arange(len(keys))
    sort_keys.sort()
    original_indices = sort_keys & (1 << index_bits) - 1
    sort_keys >>= index_bits
    is_run_start = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int64)
    np.not_equal(sort_keys[1:], sort_keys[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    ranks = is_run_start.astype(np.int64)
    ranks[:1] = 0
    inverse[original_indices] = np.cumsum(ranks, out=ranks)
    return sort_keys.take(starts), inverse


def iter_group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group ID with its indices, both ascending. IDs are small non-negative integers."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, run_starts(group_ids[order]))[1:]:
        yield int(group_ids[indices[0]]), indices


def fibonacci_hash(ids: np.ndarray) -> np.ndarray:
    """Compute 31-bit Fibonacci hashes, which distribute IDs with a common stride evenly."""
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 33).view(np.int64)


def index_in_sorted(ascending: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(ascending):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(ascending, targets), len(ascending) - 1)
    return np.where(ascending[indices] == targets, indices, -1)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a binary array. The array must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying `data`. This is the inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy()),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `column`, keeping large rows whole."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten_binary(batch[column])
            bytes_per_slice = (
                offsets[-1] // max(round(offsets[-1] / target_bytes), 1) + 1
            )
            starts = run_starts(
                offsets[:-1] // bytes_per_slice,
                np.arange(batch.num_rows) // _MAX_SLICE_ROWS,
            )
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return each group's start index, like `run_starts` but for key columns of any type.

    The batch must be non-empty and have no null keys.
    """
    changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
    return np.flatnonzero(
        np.append(True, np.logical_or.reduce([*map(np.asarray, changes)]))
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by `keys`."""
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := group_starts(batch, keys)[-1]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        elif buffered and not buffered[-1].select(keys)[-1:].equals(
            batch.select(keys)[:1]
        ):
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def squeeze(values: np.ndarray) -> list[bytes]:
    """Split integers into byte planes, least significant first, and compress each with Zstandard.

    Each plane has its own byte distribution, so the output is about half the size that Spark's
    shuffle codec produces for the same values.
    """
    values = np.ascontiguousarray(values, "<i8")
    byte_width = max(-(-int(values.view("<u8").max(initial=0)).bit_length() // 8), 1)
    planes = values.view(np.uint8).reshape(-1, 8)
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(np.ascontiguousarray(planes[:, i])) for i in range(byte_width)]


def unsqueeze(planes: Sequence[bytes]) -> np.ndarray:
    decompressed = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes
    ]
    values = np.zeros((len(decompressed[0]), 8), np.uint8)
    for i, plane in enumerate(decompressed):
        values[:, i] = plane
    return values.view("<i8").ravel()


def squeeze_sorted(ascending: np.ndarray) -> list[bytes]:
    return squeeze(np.diff(ascending, prepend=0))


def unsqueeze_sorted(planes: Sequence[bytes]) -> np.ndarray:
    return np.cumsum(unsqueeze(planes))
