"""Words of Arrow text batches as arrays: one owner and one vocabulary code per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split into words at a time.
CHUNK_BYTES = 8 << 20


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text each; one longer text is a batch of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encode_words(texts: pa.Array, lower=pc.utf8_lower) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space: owner (text number) and code of each word, and the distinct words."""
    parts = pc.ascii_split_whitespace(lower(pc.fill_null(texts, "")))
    owner = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    words = words.filter(real).dictionary_encode()
    return owner[real.to_numpy(zero_copy_only=False)], words.indices.to_numpy(zero_copy_only=False), words.dictionary


def pair_counts(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, code) pairs in order, with how often each occurs."""
    pairs, times = np.unique(owner.astype(np.int64) << 32 | codes.astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, times


#: ASCII bytes that are neither letters nor digits become spaces, A-Z become lower case, all others stay.
PLAIN_BYTES = bytes((b | 0x20 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_text(texts: pa.Array) -> pa.Array:
    """Texts in which only letters, digits and characters beyond ASCII are left, with spaces for the rest."""
    texts = pa.concat_arrays([texts])  # copies a slice, so that its buffers hold no other rows
    _, offsets, data = texts.buffers()
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer((data.to_pybytes() if data else b"").translate(PLAIN_BYTES)), offset=texts.offset)
