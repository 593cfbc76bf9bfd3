"""Score texts for toxicity with a weighted lexicon that handles obfuscated spellings.

Texts and terms are normalised the same way, so ``1d10t``, ``IDIOT`` and ``idiot`` with a Cyrillic o
map to the same word. One Aho-Corasick pass then finds all terms and exception phrases. Scoring is
a map over the documents, with no shuffle.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import arrays, frames

# Common English insults, used to seed a lexicon that is then fitted to labelled documents.
INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumbass idiot idiots imbecile jerk loser "
    "losers moron morons nitwit pathetic scum scumbag stupid trash worthless"
).split()

# Benign phrases that contain one of those words and would otherwise be false positives.
HARMLESS_PHRASES = (
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Maps each Latin letter to the digits and the Cyrillic, Greek and Latin letters that resemble it.
# A 1 can stand for either i or l, so both normalise to the same letter.
HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "с",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
# One or two symbols inside a word, or a dollar sign at its start. Elsewhere they are punctuation.
_SYMBOLS_AS_LETTERS = re.compile(
    r"[@$!](?:(?<=\w.)[@$!]?|(?<=\$)(?<![@$!].))(?=[^\W\d_])"
)
_WHOLE_NUMBER = re.compile(r"[0-9](?<![^\W_].)[0-9]*+(?![^\W_])")

# Length normalisation scale: weights apply in full to texts much shorter than this.
_SHORT_TEXT_WORDS = 100

# The weight of a word known to be toxic, and the prior log-odds that a word is toxic.
_FULL_WEIGHT, _PRIOR_LOG_ODDS = 10.0, -7.0


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases.

    Attributes:
        weights: Log-odds contribution of one occurrence of each term in a very short text.
        exceptions: Phrases within which term matches are ignored.
        bias: Log-odds of a text with no matching terms.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    bias: float = -4.0


SEED_LEXICON = Lexicon(dict.fromkeys(INSULTS, _FULL_WEIGHT))


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    if category[0] not in "LMN":
        return " "
    lower = character.lower()[0]
    return _HOMOGLYPH_TO_LETTER.get(lower, lower)


def normalise_texts(texts: Sequence[str]) -> list[str]:
    """Return each text as normalised words, separated and surrounded by single spaces.

    Invisible characters and combining accents are removed. Precomposed letters keep their accents,
    which distinguish words. Standalone numbers are masked so they are not read as leetspeak.
    """
    preprocessed = []
    for text in texts:
        text = unicodedata.normalize("NFKC", text)
        text = _SYMBOLS_AS_LETTERS.sub(
            lambda match: match[0].translate(_SYMBOL_TO_LETTER), text
        )
        preprocessed.append(_WHOLE_NUMBER.sub("2", text))
    code_points, offsets = arrays.normalise_characters(
        preprocessed, _normalise_character
    )
    joined = code_points.tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in pairwise(offsets.tolist())]


class _LexiconMatcher:
    """Matches lexicon terms as whole words in normalised texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        terms = sorted(lexicon.weights, key=lexicon.weights.get)
        entries = [
            *zip(normalise_texts(terms), terms),
            *((key, None) for key in normalise_texts(lexicon.exceptions)),
        ]
        for key, term in entries:
            if key.strip():
                self._automaton.add_word(key, (len(key), term))
        self._automaton.make_automaton()

    def count(self, text: str) -> dict[str, int]:
        """Count the occurrences of each term, excluding those inside an exception phrase."""
        matches = list(self._automaton.iter(text)) if len(self._automaton) else []
        matches.sort(key=lambda match: (-match[0], -match[1][0]))
        counts: dict[str, int] = {}
        exception_start = len(text)
        for end, (length, term) in matches:
            if term is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                counts[term] = counts.get(term, 0) + 1
        return counts


def _length_factor(n_words: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(1 + n_words / _SHORT_TEXT_WORDS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``score`` (0 to 1), ``n_words`` and ``hits`` (match count per term).

    The score is ``sigmoid(bias + weight of all hits / sqrt(1 + n_words / 100))``, so a single hit
    gives a high score in a short text but not in a long one. Texts are never truncated. A null or
    empty text has no hits and scores ``sigmoid(bias)``. Duplicate rows are scored independently. If
    several terms normalise to the same words, the one with the highest weight is used.
    """

    def score_slices(slices: frames.Slices) -> Iterator[Sequence]:
        matcher = _LexiconMatcher(lexicon)
        for (texts,) in slices:
            normalised = normalise_texts(texts.to_pylist())
            hits = [matcher.count(text) for text in normalised]
            n_words = np.array([text.count(" ") - 1 for text in normalised])
            total_weights = [
                sum(lexicon.weights[term] * n for term, n in row.items())
                for row in hits
            ]
            yield _sigmoid(
                lexicon.bias + total_weights * _length_factor(n_words)
            ), n_words, hits

    schema = "score double, n_words long, hits map<string, int>"
    return frames.with_arrow_columns(
        docs, [frames.sanitise_text(text_col)], score_slices, schema, 256 << 10
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend and reweight the ``seed`` lexicon using labelled documents in any language.

    Trains on at most ``max_examples`` documents, sampled by id hash, and adds at most ``max_terms``
    words. Null ids and labels are ignored. Documents are deduplicated by id, keeping the maximum
    text, and an id is toxic if any of its labels is true. Returns ``seed`` unchanged unless the
    examples include both classes.
    """
    doc_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = runtime.materialize(
        docs.select(
            F.col(id_col).alias("id"), frames.sanitise_text(text_col).alias("text")
        )
        .join(frames.sample_ids(doc_labels, "id", max_examples), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic")
        .distinct()
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return seed
    seed_terms = {key.strip() for key in normalise_texts(list(seed.weights))}
    candidate_terms = _select_toxic_terms(
        examples, class_counts[True] / sum(class_counts.values()), max_terms
    )
    new_terms = {
        word: weight
        for word, weight in candidate_terms.items()
        if word not in seed_terms
    }
    initial_lexicon = replace(seed, weights={**seed.weights, **new_terms})
    scored = score_toxicity(examples, initial_lexicon).select(
        "toxic", "n_words", "hits"
    )
    return _fit_weights(initial_lexicon, scored.collect())


def _select_toxic_terms(
    examples: DataFrame, toxic_fraction: float, max_terms: int
) -> dict[str, float]:
    """Return the normalised words most likely to be toxic, weighted by that probability.

    Assumes that 98% of a toxic word's occurrences are in toxic texts, and that other words are
    independent of the label. To avoid double-counting copies of a toxic text, a word's toxic count
    is its number of distinct preceding or following words, whichever is smaller.
    """

    def extract_occurrences(slices: frames.Slices) -> Iterator[Sequence]:
        for texts, labels in slices:
            yield [
                list(
                    map(
                        _distinct_words_with_context,
                        normalise_texts(texts.to_pylist()),
                        labels.to_pylist(),
                    )
                )
            ]

    schema = "found array<struct<word string, before string, after string>>"
    log_odds = (
        F.col("n_toxic") * math.log(0.98 / toxic_fraction)
        + F.col("n_clean") * math.log(0.02 / (1 - toxic_fraction))
        + _PRIOR_LOG_ODDS
    )
    word_scores = (
        frames.with_arrow_columns(
            examples, [F.col("text"), F.col("toxic")], extract_occurrences, schema
        )
        .select(F.inline("found"))
        .groupBy("word")
        .agg(
            F.expr(
                "least(size(collect_set(before)), size(collect_set(after))) AS n_toxic"
            ),
            F.expr("count_if(before IS NULL) AS n_clean"),
        )
        .filter((F.col("n_toxic") >= 2) & (log_odds > -3))
        .select("word", log_odds.alias("evidence"))
    )
    top_words = (
        word_scores.orderBy(F.desc("evidence"), "word").limit(max_terms).collect()
    )
    return {
        word: _FULL_WEIGHT * _sigmoid(log_odds).item() for word, log_odds in top_words
    }


def _distinct_words_with_context(text: str, with_neighbours: bool) -> list[tuple]:
    words = text.split()
    if not with_neighbours:
        return [(word, None, None) for word in set(words)]
    return list(
        {
            context[0]: context
            for context in zip(words, ["", *words], [*words[1:], ""])
        }.values()
    )


def _fit_weights(
    initial_lexicon: Lexicon,
    scored_rows: Sequence,
    l2_penalty: float = 0.1,
    n_steps: int = 1_000,
) -> Lexicon:
    """Logistic regression with non-negative weights, which stay near ``start`` without evidence."""
    term_to_index = {term: index for index, term in enumerate(initial_lexicon.weights)}
    entries = [
        (i, term_to_index[term], n)
        for i, row in enumerate(scored_rows)
        for term, n in row.hits.items()
    ]
    row_indices, term_indices, counts = np.array(entries, np.int64).reshape(-1, 3).T
    features = (
        counts
        * _length_factor(np.array([row.n_words for row in scored_rows]))[row_indices]
    )
    labels = np.array([row.toxic for row in scored_rows])

    prior = np.array([*initial_lexicon.weights.values(), initial_lexicon.bias])
    weights = prior.copy()
    squared_grad_sum = np.full(len(prior), 1.0)
    for _ in range(n_steps):
        log_odds = (
            np.bincount(row_indices, features * weights[term_indices], len(labels))
            + weights[-1]
        )
        error = _sigmoid(log_odds) - labels
        term_gradient = np.bincount(
            term_indices, features * error[row_indices], len(term_to_index)
        )
        gradient = np.append(term_gradient, error.sum()) + l2_penalty * (
            weights - prior
        )
        squared_grad_sum += gradient**2
        weights -= 2 * gradient / np.sqrt(squared_grad_sum)
        weights[:-1] = np.maximum(weights[:-1], 0)

    *fitted_weights, bias = np.round(weights, 4).tolist()
    positive_weights = {
        term: weight
        for term, weight in zip(term_to_index, fitted_weights)
        if weight > 0
    }
    return replace(initial_lexicon, weights=positive_weights, bias=bias)
