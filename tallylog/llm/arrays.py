"""Task-local helpers for ragged arrays of texts, words or ids, stored as flat values and lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` in 64-bit precision. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size`` each; oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_windows(
    lengths: np.ndarray, size: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return ``(segment_ids, starts, lengths)`` of windows fully covering each non-empty segment."""
    window_counts = np.where(
        lengths > 0, 1 + np.maximum(-((size - lengths) // stride), 0), 0
    )
    segment_ids = np.repeat(np.arange(len(lengths)), window_counts)
    offsets = span_indices(0, window_counts) * stride
    return (
        segment_ids,
        lengths_to_offsets(lengths)[segment_ids] + offsets,
        np.minimum(lengths[segment_ids] - offsets, size),
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` and its ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_before(
    texts: pa.Array, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each flagged byte of `utf8_bytes`; return the parts and their count per text."""
    offsets = lengths_to_offsets(byte_lengths(texts))
    boundaries = np.append(split_mask, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_string_array(utf8_bytes(texts), boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def split_long_parts(
    parts: pa.Array, counts: np.ndarray, chunk_size: int
) -> tuple[pa.Array, np.ndarray]:
    """Split long parts at character boundaries into chunks of about ``chunk_size`` bytes."""
    data = utf8_bytes(parts)
    lengths = byte_lengths(parts)
    if lengths.max(initial=0) <= chunk_size:
        return parts, counts
    part_ids, starts, _ = sliding_windows(lengths, chunk_size, chunk_size)
    while (is_continuation_byte := data[starts] >> 6 == 0b10).any():
        starts -= is_continuation_byte
    return to_string_array(data, np.append(starts, len(data))), segment_sums(
        np.bincount(part_ids), counts
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return the flattened words and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = byte_lengths(tokens) > 0
    return tokens.filter(is_word), segment_sums(
        is_word, token_lists.value_lengths().to_numpy()
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or ``len(vocabulary)`` if it is not found."""
    return (
        pc.index_in(values, vocabulary.cast(values.type))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
