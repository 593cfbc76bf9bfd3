"""Parse a SentencePiece model file and convert it to a tokenizer for the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, models, normalizers

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values of the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == 2:
            length, position = _read_varint(message, position)
        else:
            length = {1: 8, 5: 4}[wire_type]
        yield field_number, struct.unpack_from(f"{length}s", message, position)[0]
        position += length


def disable_normaliser(model_bytes: bytes) -> bytes:
    """Append fields that disable normalisation. In protobuf, later fields override earlier ones."""
    overrides = bytes(
        [8 * _CHARACTER_MAP + 2, 0, 8 * _DUMMY_PREFIX, 0, 8 * _SQUEEZE_SPACES, 0]
    )
    return model_bytes + bytes([8 * _NORMALISER + 2, len(overrides)]) + overrides


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's vocabulary and settings. A piece's id is its index in ``pieces``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it is invalid or unsupported."""
        try:
            fields = list(_iter_protobuf_fields(model_bytes))
            entries = [
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == _PIECES
            ]
            trainer, normaliser = (
                dict(
                    _iter_protobuf_fields(
                        b"".join(
                            value
                            for field_number, value in fields
                            if field_number == spec_field
                        )
                    )
                )
                for spec_field in (_TRAINER, _NORMALISER)
            )
            score_bytes = b"".join(
                entry.get(_PIECE_SCORE, bytes(4)) for entry in entries
            )
            model = cls(
                pieces=tuple(entry[_PIECE_TEXT].decode() for entry in entries),
                scores=struct.unpack(f"<{len(entries)}f", score_bytes),
                kinds=tuple(entry.get(_PIECE_KIND, NORMAL) for entry in entries),
                algorithm=trainer.get(_ALGORITHM, UNIGRAM),
                byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
                unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
                character_map=normaliser.get(_CHARACTER_MAP, b""),
                dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
                squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
            )
        except (LookupError, TypeError, AttributeError, struct.error) as error:
            raise ValueError("This is not a SentencePiece model.") from error
        if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in model.kinds:
            raise ValueError(
                "Expected a unigram or BPE model with a piece for unknown text."
            )
        if trainer.get(_MARKER_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "Only models that mark spaces at the start of a word are supported."
            )
        return model

    def of_kind(self, *kinds: int) -> list[str]:
        """Return the pieces of the given kinds."""
        return [piece for piece, kind in zip(self.pieces, self.kinds) if kind in kinds]

    def keeps_words_apart(self) -> bool:
        """Return whether splitting text before each run of word boundary markers preserves its ids."""
        pieces = self.of_kind(NORMAL, USER_DEFINED)
        return WORD_BOUNDARY_MARKER in pieces and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each token id."""

        def get_surface(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return special_surfaces.get(
                kind, piece.replace(WORD_BOUNDARY_MARKER, " ")
            ).encode()

        return list(map(get_surface, self.pieces, self.kinds))

    def normaliser(self) -> normalizers.Normalizer:
        """Build a normaliser that maps characters, removes extra spaces and turns spaces into markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(
                normalizers.Replace(Regex(rf"\A |[ {WORD_BOUNDARY_MARKER}]+\z"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
        return normalizers.Sequence(
            [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
        )

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalised, and therefore contains no spaces.

        To batch texts in one string, end each with a space, which encodes to the first unused id.
        """
        # Prefix these pieces so that no input matches them, or a literal <s> would encode to that id.
        reserved_kinds = (UNKNOWN, CONTROL, UNUSED)
        tokens = [
            f"  {p}" if kind in reserved_kinds else p
            for p, kind in zip(self.pieces, self.kinds)
        ]
        tokens.append(" ")
        unk_id = self.kinds.index(UNKNOWN)
        if self.algorithm == UNIGRAM:
            scored_tokens = list(zip(tokens, [*self._unigram_scores(), 0.0]))
            return Tokenizer(models.Unigram(scored_tokens, unk_id, self.byte_fallback))

        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        options = {"unk_token": tokens[unk_id], "byte_fallback": self.byte_fallback}
        tokenizer = Tokenizer(
            models.BPE(vocabulary, self._merges(), fuse_unk=True, **options)
        )
        tokenizer.add_tokens(self.of_kind(USER_DEFINED))
        return tokenizer

    def _unigram_scores(self) -> list[float]:
        """Return scores that always prefer user-defined pieces and never match byte pieces literally."""
        overrides = {USER_DEFINED: 0.0, BYTE: 6 * (min(self.scores) - 10)}
        return [
            overrides.get(kind, score) for score, kind in zip(self.scores, self.kinds)
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merge pairs, ordered by descending score of the merged piece.

        SentencePiece resolves ties, as in runs of spaces, from left to right. Merge ranks cannot
        tie here, but ranking the longer left part first has the same effect.
        """
        entries = zip(self.pieces, self.scores, self.kinds)
        scores = {piece: score for piece, score, kind in entries if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split_index, piece[:split_index], piece[split_index:])
            for piece, score in scores.items()
            for split_index in range(1, len(piece))
            if piece[:split_index] in scores and piece[split_index:] in scores
        )
        return [(left, right) for _, _, left, right in ranked_merges]
