"""Corpus pipeline: filter toxic documents, remove exact and near duplicates, then pack into training sequences.

Each stage consumes the previous stage's output. Unused columns pass through, null texts are treated as empty, and
empty input produces empty output. Rows that share a ``doc_id`` are kept if any of them passes the filter.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.llm.corpus import filter_kept_documents, read_corpus_table
from offerlens.llm.exact_dedup import find_exact_duplicates
from offerlens.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    build_packing_layout,
    read_training_labels,
)
from offerlens.llm.simhash import find_simhash_duplicates
from offerlens.llm.toxicity import classify_toxicity
from offerlens.scratch import new_folder_path, scratch_scope
from offerlens.session import build_session
from offerlens.sources.folders import exists, is_committed, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Keep all if there are no toxic labels."""
    predictions = classify_toxicity(docs, read_training_labels(spark, sf_dir))
    return filter_kept_documents(docs, predictions.withColumn("kept", ~col("rejected")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id. Duplicate rows are also dropped."""
    return filter_kept_documents(docs, find_exact_duplicates(docs), drop_repeats=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near duplicates. Duplicate rows are also dropped."""
    return filter_kept_documents(
        docs,
        find_simhash_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE),
        drop_repeats=True,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document segment a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet to ``<out_dir>/<name>/attempt-<n>`` and read back by the next. Rerunning
    with the same output directory resumes after the last committed stage and never deletes data.
    """
    out_dir = out_dir or new_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_paths = (f"{out_dir}/{name}/attempt-{attempt}" for attempt in count(1))
        stage_dir = next(
            path
            for path in attempt_paths
            if is_committed(spark, path) or not exists(spark, path)
        )
        if not is_committed(spark, stage_dir):
            with scratch_scope():
                write_once(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder with documents and labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="the folder to write the stages to",
    )
    folders = parser.parse_args()
    print(
        f"{run(build_session(), folders.input, folders.output).count()} pieces packed"
    )
