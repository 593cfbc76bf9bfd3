"""Identify the language of texts with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams of length one to four
that two texts share, normalised so that a text scores 1 against itself. One-versus-rest
kernel ridge regression is fitted on Nyström landmarks, so training solves one small linear system.
Prediction is a map over the documents, with no shuffle.

Presence features ignore frequency, so a short quotation would weigh as much as the rest of a long
document. Texts are therefore split into passages, and the outputs are averaged across passages.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import arrays, frames
from shelfspark.llm.arrays import IncidenceMatrix

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_MAX_NGRAM_LENGTH = 4
# Bits used for the n-gram hash in a 32-bit key. The remaining bits hold the passage index.
_NGRAM_HASH_BITS = 22
_PASSAGE_LENGTH, _PASSAGES_AT_ONCE = 400, 256
_SLICE_BYTES, _SLICE_ROWS = 256 << 10, 128


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: The labels that the model can predict.
        grams: The hashed n-grams of all landmarks.
        weights: One row per n-gram and one column per language. This is the landmarks' presence
            matrix times their coefficients, so a single matrix product evaluates all kernels.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray


def _normalise_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def extract_ngrams(texts: Sequence[str]) -> IncidenceMatrix:
    """Extract distinct hashed n-grams from up to 1,024 texts, lowercased and keeping only letters."""
    codes, offsets = arrays.normalise_characters(texts, _normalise_character)
    row_bits = (
        arrays.offsets_to_row_indices(offsets).astype(np.uint32) << _NGRAM_HASH_BITS
    )
    keys, hashes = [], np.zeros(len(codes), np.uint32)
    for shift in range(min(_MAX_NGRAM_LENGTH, len(codes))):
        count = len(codes) - shift
        hashes = (hashes[:count] ^ hashes[:count] >> 15 ^ codes[shift:]) * np.uint32(
            0x9E3779B1
        )
        is_valid = (
            row_bits[:count] == row_bits[shift:] if shift else codes != arrays.SPACE
        )
        keys.append((row_bits[:count] | hashes >> (32 - _NGRAM_HASH_BITS))[is_valid])
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.runs(keys)[:-1]]
    row_offsets = np.searchsorted(
        keys >> _NGRAM_HASH_BITS, np.arange(len(offsets), dtype=np.uint32)
    )
    return IncidenceMatrix(keys & ((1 << _NGRAM_HASH_BITS) - 1), row_offsets)


def _split_passages(text: str) -> list[str]:
    """Split a text into passages of roughly equal length."""
    count = frames.tasks_for(len(text), _PASSAGE_LENGTH)
    return [
        text[i * len(text) // count : (i + 1) * len(text) // count]
        for i in range(count)
    ]


def _iter_passage_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, IncidenceMatrix]]:
    """Yield (source row indices, n-gram matrix) for batches of passages of bounded size."""
    indexed_passages = (
        (row, passage)
        for row, text in enumerate(texts.to_pylist())
        for passage in _split_passages(text)
    )
    for batch in batched(indexed_passages, _PASSAGES_AT_ONCE):
        rows, passages = zip(*batch)
        yield np.array(rows), extract_ngrams(passages)


def compute_kernel(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute the normalised kernel matrix between the rows of ``left`` and ``right``."""
    return arrays.compute_overlaps(left, right) / np.outer(
        _compute_norms(left), _compute_norms(right)
    )


def _compute_norms(ngrams: IncidenceMatrix) -> np.ndarray:
    return np.sqrt(np.maximum(ngrams.sizes, 1))


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a classifier on at most ``examples_per_language`` documents per label, sampled by hash.

    The first ``n_landmarks`` examples, balanced across languages, each supply one landmark passage.
    Rows with a null id or label, the label ``und`` or no letters are ignored, and duplicate ids
    count once. If no examples remain, an empty model is returned.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("string").alias("label"),
        frames.sanitise_text(text_col).alias("text"),
    ).filter(F.col("id").isNotNull() & (F.col("label") != UNDETERMINED))
    examples = runtime.materialize(
        labelled.join(
            _sample_per_label(labelled, examples_per_language), ["id", "label"]
        )
        .groupBy("label", "rank")
        .agg(F.max("text").alias("text"))
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    languages = tuple(
        sorted(row.label for row in examples.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros(0, np.uint32), np.zeros((0, 0)))

    landmarks = _select_landmarks(examples, max(n_landmarks, len(languages)))
    n_features = len(landmarks.sizes)
    shape = (n_features, n_features + len(languages))

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for texts, labels in arrays.slice_batches(batches, 4 * _SLICE_BYTES):
            targets = np.eye(len(languages))[
                pc.index_in(labels, pa.array(languages)).to_numpy()
            ]
            for rows, ngrams in _iter_passage_ngrams(texts):
                similarity = compute_kernel(ngrams, landmarks)
                total += similarity.T @ np.hstack([similarity, targets[rows]])
        return total

    moments = frames.sum_arrays(
        examples.select("text", "label"), accumulate_normal_equations, shape
    )
    system = moments[:, :n_features] + ridge * compute_kernel(landmarks, landmarks)
    coefficients = np.linalg.lstsq(system, moments[:, n_features:], rcond=1e-12)[0]

    vocab, vocab_indices = np.unique(landmarks.columns, return_inverse=True)
    landmark_indices = arrays.offsets_to_row_indices(landmarks.offsets)
    weights = [
        np.bincount(
            vocab_indices, (column / _compute_norms(landmarks))[landmark_indices]
        )
        for column in coefficients.T
    ]
    return LanguageModel(languages, vocab, np.column_stack(weights))


def _sample_per_label(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return ``id``, ``label`` and ``rank`` for the ``sample_size`` lowest-hash ids per label."""
    ids = labelled.select("id", "label").distinct()
    label_counts = ids.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")

    cutoffs = [
        (label, frames.compute_sampling_cutoff(sample_size, n_ids))
        for label, n_ids in label_counts
    ]
    cutoffs = runtime.create_small_dataframe(
        labelled.sparkSession, cutoffs, "label string, bound double"
    )
    candidates = ids.join(F.broadcast(cutoffs), "label").filter(
        frames.draw("id") <= F.col("bound")
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(frames.draw("id"), "id")
    )
    ranked = candidates.select("id", "label", rank.alias("rank"))
    return F.broadcast(ranked.filter(F.col("rank") <= sample_size))


def _select_landmarks(examples: DataFrame, n_landmarks: int) -> IncidenceMatrix:
    """Return the n-grams of the passage with the most distinct words in each top-ranked example."""

    def select_most_diverse_passage(text: str) -> str:
        return max(_split_passages(text), key=lambda passage: len(set(passage.split())))

    def extract_landmark_ngrams(slices: frames.Slices) -> Iterator[Sequence]:
        for (texts,) in slices:
            yield [
                arrays.pack_binary(
                    *extract_ngrams(
                        [
                            select_most_diverse_passage(text)
                            for text in texts.to_pylist()
                        ]
                    )
                )
            ]

    landmark_keys = (
        examples.select("rank", "label").orderBy("rank", "label").limit(n_landmarks)
    )
    selected = examples.join(F.broadcast(landmark_keys), ["rank", "label"])
    ngrams_df = frames.with_arrow_columns(
        selected,
        [F.col("text")],
        extract_landmark_ngrams,
        "grams binary",
        slice_rows=_PASSAGES_AT_ONCE,
    )
    table = (
        ngrams_df.drop("text")
        .toArrow()
        .sort_by([("rank", "ascending"), ("label", "ascending")])
    )
    data, offsets = arrays.get_bytes_and_offsets(table["grams"])
    return IncidenceMatrix(data.view(np.uint32), offsets // 4)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's share of all positive regression outputs.

    Texts are never truncated. Texts that are null or contain no letters get ``und`` with score 0,
    as do all texts if the model is empty. Texts in an unknown script score close to 0.
    Ties are broken alphabetically by language. Duplicate rows each get a prediction.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    weights = model.weights if model.languages else np.zeros((0, 1))

    def predict(slices: frames.Slices) -> Iterator[Sequence]:
        vocab_lookup = np.full(1 << _NGRAM_HASH_BITS, -1, np.int32)
        vocab_lookup[model.grams] = np.arange(len(model.grams))
        for (texts,) in slices:
            outputs = _predict_language_scores(texts, vocab_lookup, weights)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            positive = np.maximum(outputs, 0)
            # Clamp the denominator so that weak spurious matches do not get high scores.
            score = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 0.05)
            yield labels[
                np.where(has_letter, outputs.argmax(axis=1), -1)
            ], score * has_letter

    inputs = [frames.sanitise_text(text_col)]
    schema = "lang_pred string, score double"
    return frames.with_arrow_columns(
        docs, inputs, predict, schema, _SLICE_BYTES, _SLICE_ROWS
    )


def _predict_language_scores(
    texts: pa.Array, vocab_lookup: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mean passage output per text and language, weighted by n-gram count.

    Outputs are linear in the presence features, so passages are summed before the matrix product.
    """
    outputs = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for rows, ngrams in _iter_passage_ngrams(texts):
        vocab_indices = vocab_lookup[ngrams.columns]
        passage_indices = arrays.offsets_to_row_indices(ngrams.offsets)[
            vocab_indices >= 0
        ]
        vocab_indices = vocab_indices[vocab_indices >= 0]
        vocab_mask = np.zeros(len(weights), bool)
        vocab_mask[vocab_indices] = True
        n_rows = rows[-1] + 1 - rows[0]
        n_cols = vocab_mask.sum()
        flat_indices = (rows - rows[0])[passage_indices] * n_cols + (
            np.cumsum(vocab_mask) - 1
        )[vocab_indices]
        presence = np.bincount(
            flat_indices, _compute_norms(ngrams)[passage_indices], n_rows * n_cols
        )
        outputs[rows[0] : rows[-1] + 1] += (
            presence.reshape(n_rows, n_cols) @ weights[vocab_mask]
        )
        ngram_counts += np.bincount(rows, ngrams.sizes, len(texts))
    return outputs / np.maximum(ngram_counts, 1)[:, None]
