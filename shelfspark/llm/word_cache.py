"""Tokenize each distinct word about once per task, for tokenizers whose tokens never span words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm import arrays
from shelfspark.operators.kernels import splitmix64

SLICE_BYTES = 1 << 20
_SLOT_BITS = 22
_MAX_BYTES = 80 << 20


class _ByteStringPool:
    """Append-only buffer of byte strings that uses far less memory than separate Python objects."""

    def __init__(self) -> None:
        self._data, self._ends = bytearray(), bytearray(8)

    def __len__(self) -> int:
        return len(self._ends) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._ends)

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.get_bytes_and_offsets(values)
        self._ends += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordCache:
    """Direct-mapped cache from words to token IDs, cleared when it exceeds its size limit.

    Each hash slot points to the word most recently inserted there. ``encode_words`` returns the
    token IDs of each word in a batch, packed as 32-bit integers.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        """Reset the cache to a single empty-word sentinel that all slots point to."""
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = _ByteStringPool(), _ByteStringPool()
        for pool in (self._words, self._ids):
            pool.extend(pa.array([b""]))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return the token IDs of each text.

        ``data`` and ``offsets`` hold the UTF-8 texts, and ``is_word_start`` marks the bytes before
        which a text can be split.
        """
        if self._words.nbytes + self._ids.nbytes > _MAX_BYTES:
            self._forget()
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = arrays.pack_binary(data, boundaries).dictionary_encode()
        indices = self._places(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        id_bytes, id_offsets = arrays.get_bytes_and_offsets(self._ids.take(indices))
        return arrays.to_list_array(
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the pool indices of the distinct ``words``, tokenizing and inserting cache misses."""
        slots = _hash_to_slots(words)
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss).view(pa.string())
        indices[is_miss] = self._slots[slots[is_miss]] = len(self._words) + np.arange(
            len(new_words)
        )
        self._words.extend(new_words)
        self._ids.extend(
            self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        )
        return indices


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Map each non-empty word to a cache slot by hashing its first and last eight bytes."""
    data, offsets = arrays.get_bytes_and_offsets(words)
    uint64_windows = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)
    starts = offsets[:-1]
    width = np.minimum(np.diff(offsets), 8)
    unused_bits = (64 - 8 * width).astype(np.uint64)
    prefix = uint64_windows[starts] << unused_bits
    suffix = uint64_windows[offsets[1:] - width] << unused_bits
    return splitmix64(splitmix64(prefix) + suffix) >> np.uint64(64 - _SLOT_BITS)
