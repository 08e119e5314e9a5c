"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 4 * 2**20


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into consecutive slices that each weigh at most ``max_weight``, excluding their last item."""
    starts = find_run_starts(lengths_to_starts(weights) // max_weight).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``target_bytes`` of ``text`` to bound task memory. Individual texts are never split."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[rows]


def texts_of(rows: pa.RecordBatch | pa.Table) -> pa.Array:
    """Return a contiguous copy of the ``text`` column, with nulls replaced by empty strings.

    Arrow's ``ascii_lower`` needs the data to start at buffer offset 0, which holds for a copy but not a cast slice.
    """
    texts = rows["text"].cast(pa.large_string()).fill_null("")
    return pa.concat_arrays(
        [texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts]
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array."""
    return lengths_to_offsets(lengths)[:-1]


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each position in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.repeat(starts - lengths_to_starts(lengths), lengths) + np.arange(
        lengths.sum(dtype=np.int64)
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
