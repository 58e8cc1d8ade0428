"""NumPy and Arrow idioms for the work inside tasks. Ragged data is a flat array and the offsets of its rows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive rows begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each ragged row; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_binary(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Byte strings that share the memory of ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_buffers(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of texts or byte strings. Null is empty."""
    texts = to_contiguous_array(texts.cast(pa.large_binary()).fill_null(b""))
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """For each position, the eight bytes from there as one number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def distinct(values: np.ndarray | ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order of first appearance, and each value's number among them."""
    encoded = to_contiguous_array(
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers: the finaliser of SplitMix64."""
    mixed = numbers.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_values(values: pa.Array) -> np.ndarray:
    """64-bit hashes of whole numbers, texts or byte strings."""
    if pa.types.is_integer(values.type):
        return mix64(values.to_numpy().astype(np.uint64))
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


class TokenizedTexts(NamedTuple):
    """The words of some texts: ``codes[offsets[i]:offsets[i + 1]]`` are those of text ``i`` in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: ArrowColumn) -> TokenizedTexts:
    """Split at ASCII white space, with A to Z in lower case. Null has no words."""
    offsets, data = to_byte_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_word = np.concatenate([[False], in_word])
    after_word[offsets] = False
    begins = in_word & ~after_word[:-1]
    letters = lower_bytes(data[in_word])
    words = as_binary(np.append(np.flatnonzero(begins[in_word]), len(letters)), letters)
    return TokenizedTexts(
        *distinct(words), np.searchsorted(np.flatnonzero(begins), offsets)
    )


def lower_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)
