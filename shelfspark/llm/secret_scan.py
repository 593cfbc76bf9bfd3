"""Detect and redact credentials using only built-in Spark functions.

Three regexes match secrets with a known format. To detect the rest, every long token is scored by
two character-level Markov chains, one trained on random strings and one on ordinary words and
identifiers, and is flagged if the log-likelihood ratio is high. Scanning is a single projection
with no shuffle.
"""

import codecs
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm import frames

# Patterns for known secret formats and for the candidate tokens scored by the Markov chains.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
LONG_TOKEN = "[A-Za-z0-9+/_-]{16,}={0,2}"
MIN_ASSIGNED_LENGTH = 6

# Tie-break order for spans with the same start. The last kind is detected by the Markov chains.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Common words in source code identifiers, used to generate negative training samples.
IDENTIFIER_WORDS = """
    abstract access account adapter add address admin api application array async attribute auth
    backup base batch block buffer builder button byte cache callback channel check class client
    close cluster code collection column command component config connection content context
    controller count create current custom data database date debug default delete device display
    document download driver dynamic element engine entry error event exception execute export
    factory fetch field file filter find folder format frame function get global graph group handler
    header height helper html http image import index info init input instance item java job json
    key label layout length level library limit line link list load local lock log main manager map
    max message method mode model module name network next node null number object offset open
    option order output package page parse path pixel policy process project property proxy public
    query queue quick range read record request resource response result row run schema search
    server service session set size source sql start state status stream string sync system table
    task test text thread time to type update url user util valid value version view widget width
    window with worker wrapper write xml zip zone
""".split()

# Markov chain states. The first state represents any other character and the start of a token.
_CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
_STATES = "".join(_CHARACTER_CLASSES)
_CLASS_BY_STATE = [char_class for char_class in _CHARACTER_CLASSES for _ in char_class]
# Interpolation weight of the character-class estimate in each transition probability.
_BACKOFF = 0.2


@dataclass(frozen=True)
class MarkovModel:
    """Log-likelihood ratio of each state transition in random strings versus ordinary text.

    Attributes:
        log_ratios: Ratios in nats, in row-major order with one row per previous state.
        threshold: Minimum sum over a token's transitions for it to be flagged as a secret.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 8.0

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token."""
        lookup = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, index: acc + lookup[index],
        )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _encode_transitions(token: Column) -> Column:
    """Return the index of the transition into each character of a token."""

    def encode_all(states: Column) -> Column:
        def encode(state: Column, index: Column) -> Column:
            return F.coalesce(F.get(states, index - 1), F.lit(0)) * len(_STATES) + state

        return F.transform(states, encode)

    alphabet = F.lit(_STATES[1:])
    return _bind_once(
        F.transform(F.split(token, ""), lambda char: F.position(char, alphabet)),
        encode_all,
    )


def fit_markov_model(samples: DataFrame, threshold: float = 8.0) -> MarkovModel:
    """Train both chains on all ``samples``, which has the columns ``sample`` and ``is_secret``.

    Null or empty samples and null labels are ignored. With no samples, no token scores as random.
    """
    transition_counts = (
        samples.filter("is_secret IS NOT NULL AND sample <> ''")
        .select(
            F.col("is_secret").cast("boolean"),
            F.explode_outer(_encode_transitions(F.col("sample"))),
        )
        .groupBy("is_secret", "col")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in transition_counts.collect():
        counts[is_secret][divmod(transition, len(_STATES))] = count
    prob_pairs = zip(
        _compute_transition_probabilities(counts[True]),
        _compute_transition_probabilities(counts[False]),
    )
    return MarkovModel(
        tuple(round(math.log(a / b), 3) for a, b in prob_pairs), threshold
    )


def _compute_transition_probabilities(counts: Counter) -> list[float]:
    """Return transition probabilities, smoothed so unseen bigrams have non-zero probability."""
    class_pair_counts = Counter()
    state_totals = Counter()
    class_totals = Counter()
    for (prev_state, next_state), count in counts.items():
        class_pair_counts[
            _CLASS_BY_STATE[prev_state], _CLASS_BY_STATE[next_state]
        ] += count
        state_totals[prev_state] += count
        class_totals[_CLASS_BY_STATE[prev_state]] += count

    def estimate_probability(prev_state: int, next_state: int) -> float:
        prev_class = _CLASS_BY_STATE[prev_state]
        next_class = _CLASS_BY_STATE[next_state]
        class_prob = (
            (class_pair_counts[prev_class, next_class] + 1)
            / (class_totals[prev_class] + len(_CHARACTER_CLASSES))
            / len(next_class)
        )
        bigram_prob = (counts[prev_state, next_state] + class_prob) / (
            state_totals[prev_state] + 1
        )
        return (1 - _BACKOFF) * bigram_prob + _BACKOFF * class_prob

    states = range(len(_STATES))
    return [
        estimate_probability(prev_state, next_state)
        for prev_state in states
        for next_state in states
    ]


def build_training_samples(
    docs: DataFrame,
    max_documents: int = 500,
    n_generated: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build training samples for a corpus that has no labelled secrets.

    Samples ``max_documents`` documents by id hash, labelling plain words as non-secret and keys
    with a known format as secret. Documents are deduplicated by id, keeping the maximum text. Each
    label also gets ``n_generated`` synthetic strings: identifiers and fillers in common styles as
    non-secrets, and hash digests in common encodings as secrets.
    """
    sanitised_docs = docs.select(
        F.col(id_col).alias("id"), frames.sanitise_text(text_col).alias("text")
    )
    sampled_ids = frames.sample_ids(
        sanitised_docs.select("id").dropna(), "id", max_documents
    )
    texts = (
        sanitised_docs.join(sampled_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    secret_pattern = f"{ACCESS_KEY}|{HEX_STRING}"
    tokens = F.explode_outer(
        F.regexp_extract_all("text", F.lit(rf"{secret_pattern}|\b[A-Za-z]{{3,}}\b"), 0)
    )
    corpus_samples = texts.select(tokens.alias("sample")).distinct()

    seeds = docs.sparkSession.range(n_generated)
    return (
        corpus_samples.withColumn("is_secret", F.col("sample").rlike(secret_pattern))
        .union(seeds.select(_generate_identifier(F.col("id")), F.lit(False)))
        .union(seeds.select(_generate_random_string(F.col("id")), F.lit(True)))
    )


def _choose_by_hash(options: Column, seed: Column, salt: int) -> Column:
    return options[F.pmod(F.hash(seed, F.lit(salt)), F.size(options))]


def _generate_identifier(seed: Column) -> Column:
    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    words = [_choose_by_hash(vocabulary, seed, salt) for salt in range(3)]
    capitalised = [F.initcap(word) for word in words]
    digits = F.pmod(F.hash(seed), F.lit(100_000_000)).cast("string")
    styles = F.array(
        F.concat(words[0], *capitalised[1:]),
        F.concat(*capitalised),
        F.concat(*capitalised, F.substring(digits, 1, 2)),
        F.concat_ws("_", *words),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("-", *words),
        F.concat_ws("/", *words),
        F.concat_ws("-", words[0], digits, F.substring(digits, 3, 4)),
        F.repeat(_choose_by_hash(F.split(F.lit("--__//0xXAa"), ""), seed, 4), 8),
    )
    return _choose_by_hash(styles, seed, 3)


def _generate_random_string(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/=", "")
    styles = F.array(
        F.substring(digest, 1, 40),
        F.upper(F.substring(digest, 1, 20)),
        base64,
        F.translate(base64, "+/=", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return _choose_by_hash(styles, seed, 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks whose results carry over.
    """
    block_size = 128

    def scan(array: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(array, F.array(F.lit(0)).cast("array<int>"), accumulate)

    def scan_blocks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(block_size)
        )
        return F.transform(
            starts, lambda start: scan(F.slice(array, start, block_size))
        )

    def propagate_carries(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 2, block_size), lambda value: combine(carry, value)
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return _bind_once(_bind_once(values, scan_blocks), propagate_carries)


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start``, kind ``order`` and ``end`` for each match that satisfies ``predicate``."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        order = F.lit(SECRET_KINDS.index(kind))
        span = F.struct(start.alias("start"), order.alias("order"), end.alias("end"))
        return F.when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches, _prefix_scan(end_deltas, lambda a, b: a + b), build_span
        )
        # Most texts contain no secrets and skip the second pass that computes offsets.
        valid_spans = F.filter(spans, lambda span: span.isNotNull())
        return F.when(
            F.exists(matches, lambda match: predicate(match)), valid_spans
        ).otherwise(F.array())

    return _bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _with_running_max_end(
    spans: Column, func: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that returns the maximum end of the spans before an index."""
    max_ends = _prefix_scan(spans["end"], F.greatest)
    return _bind_once(
        max_ends,
        lambda ends: func(lambda index: F.coalesce(F.get(ends, index - 1), F.lit(0))),
    )


def find_secrets(
    docs: DataFrame, model: MarkovModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Offsets are zero-based code point
    positions, and the end is exclusive. Each pattern finds its leftmost non-overlapping matches,
    and a span covers the whole match, so spans of different kinds can overlap. A random token is
    reported unless an earlier span contains it. Texts are never truncated, a null or empty text has
    no secrets, and duplicate rows are scanned independently.
    """
    text = frames.sanitise_text(text_col)

    def has_long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH

    def drop_covered_tokens(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return (span["order"] != SECRET_KINDS.index("random")) | (
                span["end"] > prev_max_end
            )

        return _with_running_max_end(
            spans,
            lambda max_end_before: F.filter(
                spans, lambda s, i: should_keep(s, max_end_before(i))
            ),
        )

    def label_span(span: Column) -> Column:
        kind = F.array(*map(F.lit, SECRET_KINDS))[span["order"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    all_spans = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY, F.isnotnull),
        _find_match_spans(text, "hex", HEX_STRING, F.isnotnull),
        _find_match_spans(
            text,
            "random",
            LONG_TOKEN,
            lambda token: model.log_ratio(token) >= model.threshold,
        ),
    )
    return docs.withColumn(
        "secrets",
        F.transform(
            _bind_once(F.sort_array(all_spans), drop_covered_tokens), label_span
        ),
    )


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each group of overlapping ``secrets`` in ``text`` with a single ``placeholder``."""

    def replace_spans(
        utf32_bytes: Column, max_end_before: Callable[[Column], Column]
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_end_before(index), span["start"]), F.lit(placeholder)
            )
            return F.when(span["start"] >= max_end_before(index), segment)

        tail = slice_text(max_end_before(F.size(secrets)), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, redact_span), ""), tail)

    # UTF-32 is fixed-width, so substrings are located by offset without scanning from the start.
    text = F.make_valid_utf8(text)
    redacted = _bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: _with_running_max_end(
            secrets, partial(replace_spans, utf32_bytes)
        ),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)
