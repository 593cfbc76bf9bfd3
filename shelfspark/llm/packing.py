"""Pack documents into training sequences by best fit, splitting only those that exceed capacity.

Bin packing runs in bulk-synchronous rounds over all pieces (document chunks) and open sequences:

1. Range-sort pending pieces and gaps (the free space in each sequence) together, largest first.
2. Sweep to match each piece to the smallest available gap that fits it. This is equivalent to
   bracket matching, with gaps as opening brackets and pieces as closing ones.
3. Pieces competing for a gap differ in rank, hence in bracket depth, and so get different gaps.
4. Shrink each gap by the pieces assigned to it, and carry unmatched pieces to the next round.

New sequences are opened only when a lower bound proves that they are needed. Only counts per size
are collected, so driver memory depends on the capacity rather than the corpus size.
"""

import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark import runtime
from shelfspark.llm import arrays, frames, word_cache

# Row types, encoded as their change to the bracket depth.
_GAP, _PLACED, _WAITING = 1, 0, -1

_END_OF_LATIN = 0x250


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    keep_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns the id, a zero-based ``piece`` index, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian int32) and, with ``keep_ids``, the ``ids``. A null or empty text yields only
    the end id. Every row produces pieces, including duplicate rows and rows with a null id.

    ``by_word`` encodes each distinct word once per task, which is several times faster. Use it
    for tokenizers that drop whitespace and treat each run of letters as one word.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def chunk_slices(slices: frames.Slices) -> Iterator[Sequence]:
        for encoded in _encode_slices(
            slices, Tokenizer.from_str(tokenizer_json), by_word
        ):
            ids, offsets = arrays.flatten(encoded)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                np.repeat(offsets[:-1], n_pieces) + piece_indices * capacity, len(ids)
            )
            little_endian_ids = ids.astype("<i4", copy=False)
            pieces = {
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": [
                    zlib.crc32(little_endian_ids[start:end])
                    for start, end in pairwise(piece_offsets.tolist())
                ],
            } | ({"ids": arrays.to_list_array(ids, piece_offsets)} if keep_ids else {})
            structs = pa.record_batch(pieces).to_struct_array()
            yield [arrays.to_list_array(structs, arrays.lengths_to_offsets(n_pieces))]

    fields = "piece int, start long, length long, ids_crc32 long"
    schema = f"pieces array<struct<{fields}{', ids array<int>' if keep_ids else ''}>>"
    texts = (
        frames.coalesce_small_partitions(docs)
        .select(id_col, frames.sanitise_text(text_col))
        .toDF("id", "text")
    )
    with_pieces = frames.with_arrow_columns(
        texts, [F.col("text")], chunk_slices, schema, word_cache.SLICE_BYTES
    )
    return with_pieces.select(F.col("id").alias(id_col), F.inline_outer("pieces"))


def _encode_slices(
    slices: frames.Slices, tokenizer: Tokenizer, by_word: bool
) -> Iterator[pa.Array]:
    """Yield the token ids of the texts in each slice."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        for (texts,) in slices:
            encodings = tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        return

    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(set(string.punctuation) - set(added_token_chars))
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(punctuation.encode()))
    ] = True
    cache = word_cache.WordCache(_build_word_encoder(tokenizer))
    for (texts,) in slices:
        data, offsets = arrays.get_bytes_and_offsets(texts)
        yield cache.encode(data, offsets, can_split[np.roll(data, 1), data])


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.Array]:
    """Build an encoder for individual words. Normalisation and pre-tokenization cost several times
    more than the model itself, so Latin-script words use a per-character lookup table instead.
    """

    def preprocess_char(char: str) -> str:
        normalised = (
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
        )
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        return pre_tokens[0][0] if char.isalpha() and len(pre_tokens) == 1 else " "

    char_table = defaultdict(
        lambda: " ", enumerate(map(preprocess_char, map(chr, range(_END_OF_LATIN))))
    )
    tokenize = tokenizer.model.tokenize

    def encode(words: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for word in words:
            preprocessed = word.lstrip(" \n").translate(char_table)
            if " " in preprocessed:
                ids += tokenizer.encode(word, add_special_tokens=False).ids
            else:
                ids += [token.id for token in tokenize(preprocessed)]
            offsets.append(len(ids))
        return arrays.pack_binary(np.array(ids, np.int32), np.array(offsets))

    return encode


def pack_sequences(
    pieces: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    No sequence exceeds ``capacity``. Duplicate rows are placed separately. Ties in length are
    broken by a row hash, so the result does not depend on the input partitioning. Rows whose
    length is null or not between 1 and ``capacity`` are not placed and get nulls.
    """
    row_id_col = frames.unique_column_name(pieces, "item")
    pieces_df = pieces.drop("sequence_id", "offset")
    pieces_df = runtime.materialize(
        pieces_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    scalar_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in pieces_df.dtypes[:-1]
        if "<" not in dtype
    ]
    state = pieces_df.filter(F.col(length_col).between(1, capacity)).select(
        F.lit(_WAITING).alias("step"),
        F.col(length_col).cast("int").alias("size"),
        F.xxhash64(*scalar_cols).alias("tie"),
        F.col(row_id_col).alias("item"),
        F.lit(None).cast("long").alias("sequence_id"),
        F.lit(None).cast("long").alias("offset"),
    )

    round_states, n_sequences = [state], 0
    while True:
        pending_counts, gap_counts = _counts_by_size(state, capacity)
        if not pending_counts.any():
            break
        n_new = _min_sequences_needed(pending_counts, gap_counts)
        new_sequences = state.sparkSession.range(
            n_sequences, n_sequences + n_new, 1, frames.tasks_for(n_new)
        ).selectExpr(
            f"{_GAP} AS step", f"{capacity} AS size", "id AS tie", "id AS sequence_id"
        )
        n_sequences += n_new
        gap_counts[capacity] += n_new
        events = _split_gaps_into_slots(
            state.unionByName(new_sequences, allowMissingColumns=True),
            pending_counts,
            gap_counts,
        )
        n_partitions = frames.tasks_for(pending_counts.sum() + gap_counts.sum())
        state, _ = frames.materialize_and_count(
            _update_gaps(_match_pieces_to_slots(events, n_partitions), capacity)
        )
        round_states.append(state)

    placements = reduce(DataFrame.unionByName, round_states).filter(
        F.col("step") == _PLACED
    )
    placements = placements.select(
        F.col("item").alias(row_id_col), "sequence_id", "offset"
    )
    return pieces_df.join(placements, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
    )


def _counts_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of pending pieces and of gaps, each indexed by size."""
    counts = {step: np.zeros(capacity + 1, np.int64) for step in (_WAITING, _GAP)}
    counts_df = state.filter(F.col("step") != _PLACED).groupBy("step", "size").count()
    for step, size, count in counts_df.collect():
        counts[step][size] = count
    return counts[_WAITING], counts[_GAP]


def _min_sequences_needed(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed for the pending pieces.

    Pieces of size >= s fit only gaps of size >= s, which limits both their total tokens and their
    count. The bound is positive whenever the largest piece fits no gap, so packing terminates.
    """
    capacity = len(pending_counts) - 1

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    excess_tokens = suffix_sum(
        (pending_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    n_pieces = suffix_sum(pending_counts)
    n_gaps = suffix_sum(gap_counts)
    sizes = np.flatnonzero(pending_counts)
    excess_pieces = n_pieces[sizes] - [n_gaps[size::size].sum() for size in sizes]
    count_bounds = -(-excess_pieces // (capacity // sizes))
    return int(max(0, -(-excess_tokens // capacity), count_bounds.max()))


def _split_gaps_into_slots(
    state: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return the pending pieces and the gaps that can still fit one, with gaps split into slots.

    A gap that fits the largest piece n times gets up to n slots, so that short pieces do not need
    a round each. Slots per gap are capped so that slots do not far outnumber pending pieces.
    """
    min_size, max_size = np.flatnonzero(pending_counts)[[0, -1]]
    slots_by_size = np.arange(len(gap_counts)) // max_size
    max_slots = 1
    while (
        max_slots < slots_by_size[-1]
        and gap_counts @ np.minimum(slots_by_size, max_slots) < pending_counts.sum()
    ):
        max_slots *= 2
    n_slots_expr = f"int(greatest(1, least(size DIV {max_size}, {max_slots})))"
    return (
        state.filter(f"step <> {_PLACED} AND size >= {min_size}")
        .selectExpr("*", f"explode(sequence(1, {n_slots_expr})) AS slot")
        .selectExpr(
            "* EXCEPT (size, offset)",
            f"if(step = {_GAP}, size, NULL) AS gap",
            f"if(slot = 1, size - ({n_slots_expr} - 1) * {max_size}, {max_size}) AS size",
        )
    )


def _match_pieces_to_slots(events: DataFrame, n_partitions: int) -> DataFrame:
    """Assign each piece the ``sequence_id`` of its matching slot in the sweep, if any."""
    sort_keys = [F.desc("size"), F.desc("step"), "tie", "slot", "item"]
    sorted_events, _ = frames.materialize_and_count(
        events.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )

    # A run is a partition's rows of one size and type, so there are at most two runs per size plus
    # one per partition. Given each run's starting depth, partitions can be swept independently.
    run_keys = ["range", "size", "step"]
    runs = sorted_events.groupBy(*run_keys).agg(
        F.min("rank").alias("first"), F.sum("step").alias("change")
    )
    runs = runs.toArrow().sort_by(
        list(zip(run_keys, ["ascending", "descending", "descending"]))
    )
    runs = runs.append_column(
        "before", [arrays.lengths_to_offsets(runs["change"].to_numpy())[:-1]]
    )
    depth = F.expr(f"before + step * (rank - first) + if(step = {_GAP}, 1, 0)")

    # At a given depth, slots and pieces alternate, and there is at most one of each per size.
    prev_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy(depth).orderBy("rank")
    )
    matched_id = F.when(F.col("step") == _GAP, F.col("sequence_id")).otherwise(
        prev_sequence_id
    )
    with_runs = sorted_events.join(
        F.broadcast(events.sparkSession.createDataFrame(runs)), run_keys
    )
    return with_runs.withColumn("sequence_id", matched_id).filter("slot = 1")


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Build the next state by appending matched pieces to their sequences and shrinking the gaps."""
    # Give each unmatched piece its own window partition to avoid skew on the null key.
    sequence_window = Window.partitionBy(
        F.expr("coalesce(sequence_id, -1 - item)")
    ).orderBy(F.desc("step"), "rank")
    running_window = sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delta = F.coalesce("gap", -F.col("size"))
    with_free_space = matched.withColumns(
        {
            "free_after": F.sum(delta).over(running_window),
            "free": F.sum(delta).over(full_window),
        }
    )
    return with_free_space.selectExpr(
        f"if(step = {_WAITING} AND sequence_id IS NOT NULL, {_PLACED}, step) AS step",
        f"if(step = {_GAP}, int(free), size) AS size",
        "tie",
        "item",
        "sequence_id",
        f"{capacity} - free_after - size AS offset",
    )
