"""Encode texts to SentencePiece ids and back, with the ``tokenizers`` library as the backend.

Both directions are map-only, with no shuffle. The model is read once on the driver and shipped in
the task closure, so executors do not need the file.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfspark.llm import arrays, frames, word_cache
from shelfspark.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    UNKNOWN,
    PieceModel,
    disable_normaliser,
)

_WORDS_PER_SEQUENCE = 32
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    threads: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, the token ids of each full text. A null or empty text yields an empty list.

    With ``verify``, two validation columns are added. ``parity`` is true if the ``sentencepiece``
    library produces the same ids. ``round_trip`` is true if they decode to the exact input, which
    fails if the model remaps characters or the text contains U+2581. Duplicate rows are each encoded.

    Batches are encoded on ``threads`` threads, unless the worker already has a thread pool.
    """
    model_bytes = _read_model(model_path)

    def encode_slices(slices: frames.Slices) -> Iterator[Sequence]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = PieceModel.parse(model_bytes)
        encoder = _Encoder(model, model_bytes if verify else None)
        decoder = _Decoder(model)
        for (texts,) in slices:
            ids, parity = encoder.encode(texts)
            yield (
                (ids, parity, pc.equal(decoder.decode(ids), texts))
                if verify
                else (ids,)
            )

    schema = "ids array<int>" + (
        ", parity boolean, round_trip boolean" if verify else ""
    )
    docs = frames.coalesce_small_partitions(docs)
    inputs = [frames.sanitise_text(text_col)]
    return frames.with_arrow_columns(
        docs, inputs, encode_slices, schema, word_cache.SLICE_BYTES
    )


def decode(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a ``text`` column. A null or empty list yields an empty string.

    Control ids are skipped, and null or out-of-range ids are treated as the unknown piece. Each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    model_bytes = _read_model(model_path)

    def decode_slices(slices: frames.Slices) -> Iterator[Sequence]:
        decoder = _Decoder(PieceModel.parse(model_bytes))
        for (ids,) in slices:
            yield [decoder.decode(ids)]

    return frames.with_arrow_columns(df, [F.col(ids_col)], decode_slices, "text string")


def _read_model(path: str) -> bytes:
    """Read a model file's bytes, parsing them so that an invalid file fails before any job starts."""
    model_bytes = Path(path).read_bytes()
    PieceModel.parse(model_bytes)
    return model_bytes


class _WordEncoder:
    """Encodes normalised words, and flags any id mismatch with the ``original`` reference model."""

    def __init__(self, model: PieceModel, original: bytes | None) -> None:
        self._segmenter = model.segmenter()
        self._separator = len(model.pieces)
        self._original = None
        if original:
            self._original = SentencePieceProcessor(
                model_proto=disable_normaliser(original)
            ).encode
        self.is_disputed = False

    def __call__(self, words: list[str]) -> pa.Array:
        # Both libraries have high per-sequence overhead, so batch several words into each sequence.
        word_batches = list(batched(words, _WORDS_PER_SEQUENCE))
        sequences = [f"{' '.join(batch)} " for batch in word_batches]
        encodings = self._segmenter.encode_batch_fast(
            sequences, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        offsets = np.append(
            0, np.flatnonzero(ids == self._separator) - np.arange(len(words))
        )
        ids = ids[ids != self._separator]
        if self._original and not self.is_disputed:
            id_batches = np.split(
                ids, offsets[_WORDS_PER_SEQUENCE::_WORDS_PER_SEQUENCE]
            )
            self.is_disputed = not all(map(self._agrees, word_batches, id_batches))
        return arrays.pack_binary(ids, offsets)

    def _agrees(self, words: tuple[str, ...], ids: np.ndarray) -> bool:
        """Check parity on the joined words, then per word on a mismatch, which bare markers can cause."""
        if self._original("".join(words)) == ids.tolist():
            return True
        return list(chain.from_iterable(map(self._original, words))) == ids.tolist()


class _Encoder:
    """Encodes the texts of one task, checking parity with the ``original`` model if provided."""

    def __init__(self, model: PieceModel, original: bytes | None) -> None:
        self._model = model
        self._by_word = model.keeps_words_apart()
        self._normaliser = model.normaliser()
        self._original = (
            SentencePieceProcessor(model_proto=original) if original else None
        )
        self._words = _WordEncoder(model, original)
        self._cache = word_cache.WordCache(self._words)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, list[bool] | None]:
        """Return each text's token ids and, when verifying, whether they match the reference."""
        normalised = self._normalise(texts)
        data, offsets = arrays.get_bytes_and_offsets(normalised)
        ids = self._cache.encode(data, offsets, self._word_starts(data))
        if self._original is None:
            return ids, None
        return ids, list(
            map(self._agrees, texts.to_pylist(), normalised.to_pylist(), ids)
        )

    def _agrees(self, text: str, normalised: str, ids: pa.ListScalar) -> bool:
        """Check parity, re-encoding the full text only after a word or normalisation mismatch."""
        if self._words.is_disputed or self._original.normalize(text) != normalised:
            return self._original.encode(text) == ids.as_py()
        return True

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._model.character_map or self._model.squeeze_spaces:
            return pa.array(
                map(self._normaliser.normalize_str, texts.to_pylist()), pa.string()
            )
        # Only spaces change, so use Arrow and avoid the cost of tracking character alignments.
        if self._model.dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, " ", WORD_BOUNDARY_MARKER)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the first byte of each run of word boundary markers."""
        starts = np.zeros(len(data), bool)
        if self._by_word:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            starts[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            starts[3:] &= ~starts[:-3]
        return starts


class _Decoder:
    """Decodes token ids to text using a lookup table of their bytes."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        self._size = len(surfaces)
        self._unknown = model.kinds.index(UNKNOWN)
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        # The second half of the table is for the start of a text, where the marker is stripped.
        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            (
                surface[1:]
                if strip_prefix and piece.startswith(WORD_BOUNDARY_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._ends_opening = np.array(
            [bool(text) or not model.squeeze_spaces for text in leading_surfaces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids, offsets = arrays.flatten(id_lists)
        ids = np.where((0 <= ids) & (ids < self._size), ids, self._unknown).astype(
            np.int32
        )
        is_visible = self._is_visible[ids]
        offsets -= np.searchsorted(np.flatnonzero(~is_visible), offsets)
        ids = ids[is_visible]
        terminators = np.append(np.flatnonzero(self._ends_opening[ids]), len(ids))
        prefix_ends = np.minimum(
            terminators[np.searchsorted(terminators, offsets[:-1])] + 1, offsets[1:]
        )
        ids[
            arrays.concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])
        ] += self._size

        data, byte_offsets = arrays.get_bytes_and_offsets(self._surfaces.take(ids))
        texts = arrays.pack_binary(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped], pa.string()
            )
