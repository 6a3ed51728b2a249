"""Arrow batch helpers: size-bounded slicing, ragged arrays and word tokenisation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wattledger.llm.columns import text_or_empty

SLICE_BYTES = 4 << 20

# Fixed cost added to each row's size, so that slices of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Per-word work runs once on `distinct` and is looked up by `index`."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenise texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.not_equal(words, "")
        encoded = words.filter(is_non_empty).dictionary_encode()
        counts = segment_sums(
            is_non_empty.to_numpy(zero_copy_only=False),
            word_lists.value_lengths().to_numpy(),
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase texts and tokenise them into runs of letters."""
        return cls.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " ")
        )


def map_text_batches(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Column:
    """Return a `return_type` column computed by an Arrow UDF over size-bounded slices of the texts.

    Each task calls `make_transform` once to create the function applied to each slice.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
            )

    return arrow_udf(transform_batches, return_type)(text_or_empty())


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings into slices that exceed `limit` bytes by at most their last string."""
    starts = lengths_to_offsets(
        pc.binary_length(values).to_numpy() + ROW_OVERHEAD_BYTES
    )[:-1]
    return iter_key_runs(starts // limit)


def iter_key_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    change_points = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    bounds = [0, *change_points.tolist(), len(keys)] if len(keys) else []
    return (slice(start, end) for start, end in pairwise(bounds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise `values` to binary strings, split at the offsets `bounds` along the first axis."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    strings: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise non-null binary strings into a flat array of values and each string's offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    values = np.frombuffer(data_buffer[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // np.dtype(dtype).itemsize


def to_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like `to_binary`, but store each string as byte planes: all first bytes, then all second, etc.

    Small or sorted numbers then form long runs of equal bytes, which compress very well.
    """
    segments = (
        values[start:end].ravel().view(np.uint8) for start, end in pairwise(bounds)
    )
    return pa.array(
        [segment.reshape(-1, values.itemsize).T.tobytes() for segment in segments],
        pa.binary(),
    )


def from_planes(strings: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Like `from_binary`, but for strings serialised by `to_planes`."""
    (planes, bounds), dtype = from_binary(strings), np.dtype(dtype)
    data = np.empty_like(planes)
    width = dtype.base.itemsize
    for start, end in pairwise(bounds):
        data[start:end].reshape(-1, width).T[:] = planes[start:end].reshape(width, -1)
    return np.frombuffer(data, dtype), bounds // dtype.itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys uniformly with the SplitMix64 finaliser, which is bijective."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
