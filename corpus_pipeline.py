"""Turn raw documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema, with ``n_chars`` kept in sync with the text; other
columns are dropped. Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import create_session, runtime
from shelfspark.llm import (
    frames,
    jaccard_join,
    language_id,
    line_dedup,
    queries,
    secret_scan,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to keep bilingual texts, which score about 0.5.
MIN_LANGUAGE_SCORE = 0.4


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return _select_document_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the labelled documents, and its prediction fills in a null ``lang``.
    Without labels, only texts with no letters are dropped. Duplicate rows get the same result.
    """
    docs = _select_document_columns(docs)
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = language_id.identify_language(
        frames.repartition_if_small(docs), model
    )
    accepted_df = predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return _select_document_columns(
        accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of them.

    Documents left blank by this are dropped. All other rows are kept, even with a null text.
    """
    cleaned_df = line_dedup.drop_repeated_lines(
        _select_document_columns(docs), queries.BOILERPLATE_RULE
    )
    return _recompute_n_chars(
        cleaned_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ``doc_id``, then keep the smallest id in each group of near-duplicates.

    Texts without words never count as near-duplicates, and rows with a null id are always kept.
    """
    docs = frames.deduplicate_by_id(_select_document_columns(docs), "doc_id")
    groups_df = jaccard_join.find_near_duplicate_groups(
        frames.repartition_if_small(docs)
    )
    duplicates_df, _ = frames.materialize_and_count(
        groups_df.filter("doc_id <> component_id").select("doc_id")
    )
    return frames.join_by_id(docs, duplicates_df, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No rows are dropped; null texts stay null."""
    docs = _select_document_columns(docs)
    model = secret_scan.fit_markov_model(secret_scan.build_training_samples(docs))
    scanned_df = secret_scan.find_secrets(frames.repartition_if_small(docs), model)
    return _recompute_n_chars(
        scanned_df.withColumn(
            "text", secret_scan.redact(scanned_df["text"], scanned_df["secrets"])
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null texts are treated as empty."""
    return queries.pack_documents(frames.repartition_if_small(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is written as Parquet under the stage name, in ``output_dir`` or in a new
    directory under ``spark.checkpoint.dir``, and read back as input to the next stage.
    """
    base_dir = output_dir or runtime.new_scratch_path(spark)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}.parquet")
        docs = queries.read_corpus_table(spark, base_dir, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    args = parser.parse_args()
    run(create_session(), args.data, args.output)


if __name__ == "__main__":
    main()
