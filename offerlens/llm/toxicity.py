"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from offerlens.llm import text_cnn
from offerlens.llm.corpus import select_id_and_text, sanitize_text
from offerlens.llm.tasks import Batches, map_batches, iter_slabs
from offerlens.operators.joins import materialize_join_side
from offerlens.scratch import scratch_table

DEFAULT_THRESHOLD = 0.7

# Number of score bins. Thresholds are multiples of the bin width.
_THRESHOLD_STEPS = 100


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: text_cnn.TextCnn | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and a ``rejected`` flag for every row.

    ``labels`` (``doc_id``, ``toxic``) is used to calibrate the thresholds and to train a ``model`` if none is given.
    A score depends only on the full text, and scores at or above the threshold are rejected. Calibration uses
    leave-one-out scores for the model's training texts, so that the thresholds generalize to unseen texts.

    Null texts are scored as empty strings, and a null ``lang`` is treated as a separate language. Null labels and
    labels for unknown documents are ignored, and a document with conflicting labels counts as toxic. Rows with null
    ids and duplicate rows are kept. Empty input produces empty output.
    """
    scores = scratch_table(score_documents(docs, model or fit_classifier(docs, labels)))
    labelled = scores.withColumn("score", col("score_as_unseen")).join(
        _aggregate_labels(labels), "doc_id"
    )
    thresholds = materialize_join_side(
        fit_language_thresholds(labelled).toDF("of", "threshold")
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scores.join(thresholds, col("lang").eqNullSafe(col("of")), "left").select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    class_rows: int = 8000,
    class_bytes: int = 12 << 20,
    seed: int = 0,
) -> text_cnn.TextCnn:
    """Train on a random sample of distinct labelled texts, capped at ``class_rows`` and ``class_bytes`` per class.

    Sampling uses only ids, hashes and sizes. Only the sampled texts are collected, and none is truncated.
    """
    texts = select_id_and_text(docs).withColumn("lot", xxhash64(lit(seed), "text"))
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("n_bytes"))
    by_text = (
        sizes.filter(col("n_bytes") <= class_bytes)
        .join(_aggregate_labels(labels), "doc_id")
        .groupBy("lot", "n_bytes")
    )
    candidates = scratch_table(
        by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("is_toxic").alias("is_toxic")
        )
    )
    toxic, clean = (
        candidates.filter(col("is_toxic") == label).orderBy("lot").limit(class_rows)
        for label in (True, False)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("is_toxic").orderBy("lot")
    )
    sampled_keys = (
        toxic.union(clean)
        .withColumn("fits", cumulative_bytes <= class_bytes)
        .filter("fits")
    )
    sample = (
        texts.join(broadcast(sampled_keys), ["doc_id", "lot"])
        .select("lot", "text", "is_toxic")
        .distinct()
    )
    sample = sample.toArrow().sort_by("lot")
    pa.default_memory_pool().release_unused()
    return text_cnn.train(
        sample["text"], sample["is_toxic"].to_numpy().astype(bool), seed
    )


def score_documents(docs: DataFrame, model: text_cnn.TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` and ``score_as_unseen``, with both scores between 0 and 1.

    The model is broadcast to the executors; its size is bounded at 15 MB.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for slab in iter_slabs(batches):
            scores = model_broadcast.value.scores(slab["text"])
            scored = slab.drop_columns("text").append_column("score", pa.array(scores))
            yield scored.append_column(
                "score_as_unseen",
                pa.array(model_broadcast.value.scores_as_unseen(slab["text"], scores)),
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        sanitize_text().alias("text"),
    )
    return map_batches(
        texts,
        score_batches,
        "doc_id long, lang string, score double, score_as_unseen double",
    )


def fit_language_thresholds(labelled: DataFrame, min_examples: int = 20) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score`` that maximizes F1 for ``is_toxic`` over all labelled rows.

    Ties are broken by proximity to the default, then by the higher threshold. Languages with fewer than
    ``min_examples`` of either class are omitted. Rows are pre-aggregated into score bins, so each window partition
    has at most 100 rows however common the language is.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    bin_counts = labelled.groupBy("lang", score_bin.alias("step")).agg(
        count_if("is_toxic").alias("n_toxic"), count("*").alias("n_rows")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    n_toxic = F.sum("n_toxic").over(lang_window)
    n_rows = F.sum("n_rows").over(lang_window)
    # All thresholds above the next lower non-empty bin, up to this bin, reject the same rows.
    min_step = coalesce(lead("step").over(desc_window), lit(0)) + 1
    default_step = round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    candidates = bin_counts.select(
        "lang",
        greatest(min_step, least("step", lit(default_step))).alias("choice"),
        (
            2
            * F.sum("n_toxic").over(desc_window)
            / (F.sum("n_rows").over(desc_window) + n_toxic)
        ).alias("f1"),
        least(n_toxic, n_rows - n_toxic).alias("n_examples"),
    )
    best_step = F.max(struct("f1", -F.abs(col("choice") - default_step), "choice"))[
        "choice"
    ]
    eligible = candidates.filter(col("n_examples") >= min_examples)
    return eligible.groupBy("lang").agg(
        (best_step / _THRESHOLD_STEPS).alias("threshold")
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic") != 0).alias("is_toxic"))
    )
