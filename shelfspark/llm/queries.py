"""Predefined corpus queries over the ``documents``, ``labels`` and ``embeddings`` tables.

Tokenizer files are loaded from the given directory, falling back to ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import (
    embedding_dedup,
    frames,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    piece_codec,
    secret_scan,
    top_k,
    toxicity,
)
from shelfspark.sources.filesystem import escape_glob
from shelfspark.sources.tables import get_table_path

BOILERPLATE_RULE = line_dedup.LineDedupRule(min_length=40, min_documents=5, keep="last")
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(escape_glob(get_table_path(data_dir, table_name)))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``. Uses CRC32 so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted with 20% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        frames.repartition_if_small(docs), toxicity.fit_lexicon(docs, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document, and hash the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(
        _read_documents(spark, data_dir), BOILERPLATE_RULE
    )
    digest = F.sha2(frames.sanitise_text("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document, checking parity with ``sentencepiece`` and round-trip decoding."""
    docs = frames.repartition_if_small(_read_documents(spark, data_dir))
    encoded = piece_codec.encode(
        docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir), verify=True
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), "parity", "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, after quantizing to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = F.transform(
        "embedding", lambda value: F.floor(64 * value.cast("double"))
    )
    embeddings = embeddings.filter(
        frames.is_finite_vector(F.col("embedding"))
    ).withColumn("embedding", quantized)
    return top_k.search(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk documents, and assign the pieces to 4,096-token training sequences."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_chunk(
        docs,
        tokenizer_path,
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
        by_word=True,
        keep_ids=False,
    )
    return packing.pack_sequences(pieces, SEQUENCE_LENGTH)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return pack_documents(
        frames.repartition_if_small(_read_documents(spark, data_dir)), tokenizer_dir
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted with 25% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_language(
        frames.repartition_if_small(docs), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.find_near_duplicate_groups(
        frames.repartition_if_small(_read_documents(spark, data_dir))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the pattern-matched ones."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.fit_markov_model(secret_scan.build_training_samples(docs))
    pattern_kinds = secret_scan.SECRET_KINDS[:-1]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(frames.repartition_if_small(docs), model).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(
        embeddings, threshold=0.98, group_col="label"
    )
