"""Arrow batches of texts, cut to a bounded size, and byte counts over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. One longer text is still handled whole.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null counts as an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def byte_histograms(texts: list[bytes]) -> np.ndarray:
    """How often each byte value occurs in each text, one row per text."""
    counts = np.zeros((len(texts), 256), dtype=np.int64)
    for row, text in enumerate(texts):
        counts[row] = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    return counts


def byte_mask(characters: bytes) -> np.ndarray:
    """1.0 at the given byte values, 0 elsewhere: multiplies a histogram to a count."""
    mask = np.zeros(256)
    mask[list(characters)] = 1
    return mask


#: ASCII white space, the only word separators: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes that begin a code point in UTF-8.
CODE_POINT_STARTS = bytes(b for b in range(256) if b & 0xC0 != 0x80)


def encode_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every word's number in the slice's vocabulary, and the word count of each text."""
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = pa.array([word for text in words for word in text], type=pa.large_binary())
    return flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), counts
