"""Tests for the CNN toxicity classifier and its thresholds. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import queries, text_cnn, toxicity
from offerlens.llm.word_hashing import hash_words_to_buckets
from tests.llm.samples import documents, edge_case_documents, prose
from tests.support import assert_same_rows, load


def make_labelled_texts(seeds) -> tuple[list[str], np.ndarray]:
    toxic = np.array(seeds) % 3 == 0
    insults = np.where(toxic, "Blockhead! ", "")
    return [
        f"{prose(seed, 30)} {insult}{prose(seed + 5000, 30)}"
        for seed, insult in zip(seeds, insults)
    ], toxic


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model() -> text_cnn.TextCnn:
    texts, toxic = make_labelled_texts(range(150))
    return text_cnn.train(pa.array(texts), toxic)


def test_word_hashing_ignores_case_and_punctuation_and_shares_prefix_buckets():
    buckets, offsets = hash_words_to_buckets(
        pa.array(["Élan, «élan»", "", "élancer x"])
    )
    assert offsets.tolist() == [0, 2, 2, 4]
    assert (buckets[:, 0] == buckets[:, 1]).all() and (
        buckets[:, 0] == buckets[:, 2]
    ).tolist() == [0, 0, 1, 0]


def test_detects_toxic_word_in_long_text_without_affecting_adjacent_texts(model):
    long_text = prose(1, 30_000)
    texts = [
        "",
        f"blockhead {long_text}",
        long_text,
        f"{long_text} BLOCKHEAD",
        "",
        prose(2, 5),
    ]
    scores = model.scores(pa.array(texts))
    assert (scores >= 0.7).tolist() == [False, True, False, True, False, False]
    assert scores == pytest.approx(
        [model.scores(pa.array([text]))[0] for text in texts], abs=1e-5
    )


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    toxic = np.arange(400) % 2 == 0
    texts = [
        f"{prose(n, 3)} {'get lost' if label else 'lost get'} {prose(n + 999, 3)}"
        for n, label in enumerate(toxic)
    ]
    scores = text_cnn.train(pa.array(texts[:300]), toxic[:300]).scores(
        pa.array(texts[300:])
    )
    assert ((scores >= 0.7) == toxic[300:]).mean() >= 0.95


def test_calibration_excludes_features_unique_to_training_text():
    texts, toxic = make_labelled_texts(range(150))
    texts[0] = "Nincompoop"
    classifier = text_cnn.train(pa.array(texts), toxic)
    eval_texts = pa.array([texts[0], texts[3], "a new blockhead", ""])
    scores = classifier.scores(eval_texts)
    calibrated = classifier.scores_as_unseen(eval_texts, scores)
    assert (
        calibrated[0] < scores[0]
        and calibrated[1] >= 0.7
        and (calibrated[2:] == scores[2:]).all()
    )


def test_meets_quality_targets_on_held_out_sample_data(spark, large_sample_dir):
    scored = {
        row.doc_id: row
        for row in queries.score_toxicity(spark, large_sample_dir).collect()
    }
    assert len(scored) == len(load(large_sample_dir, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        ) and row.predicted == (row.score >= 0.7)
    labelled = [
        (scored[row["doc_id"]], row["toxic"])
        for row in load(large_sample_dir, "labels")
    ]
    score, rejected, toxic = np.array(
        [(row.score, row.rejected, label) for row, label in labelled if row.held_out]
    ).T
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() >= 0.93
    for predictions in (score >= 0.7, rejected):
        assert (
            predictions[toxic == 1].mean() >= 0.8
            and predictions[toxic == 0].mean() <= 0.02
        )


def test_handles_edge_cases(spark, model):
    rows = [*edge_case_documents(), (None, "you blockhead"), (700, "a blockhead")]
    labels_df = labels(spark, [(700, 1), (700, 0), (None, 1), (2, None), (999, 1)])
    predictions = toxicity.classify_toxicity(documents(spark, rows), labels_df, model)
    expected = [(doc_id, 0.7, "blockhead" in (text or "")) for doc_id, text in rows]
    assert_same_rows(predictions.select("doc_id", "threshold", "rejected"), expected)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    texts, toxic = make_labelled_texts(range(60))
    rows = list(enumerate([*texts, *texts, None]))
    monkeypatch.setattr(
        text_cnn, "train", lambda texts, toxic, _: (texts.to_pylist(), toxic)
    )
    labels_df = labels(
        spark, [(doc_id, int(toxic[doc_id % 60])) for doc_id in range(120)]
    )
    sampled, is_toxic = toxicity.fit_classifier(
        documents(spark, rows), labels_df, class_rows=25, class_bytes=9500
    )
    assert (
        len(set(sampled)) == len(sampled)
        and is_toxic.sum() == 20
        and 20 <= (~is_toxic).sum() <= 25
    )
    assert (
        sum(len(text.encode()) for text, label in zip(sampled, is_toxic) if not label)
        <= 9500
    )


def test_fits_optimal_threshold_per_language(spark):
    scores = {
        "easy": (0.1, 0.95),
        "mild": (0.1, 0.405),
        "harsh": (0.855, 1.0),
        None: (0.2, 0.505),
    }
    rows = [
        (lang, score, bool(toxic))
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 3
    rows += [("rare", 0.1, False), ("rare", 0.2, True), ("mild", 0.05, True)]
    labelled = spark.createDataFrame(
        rows, "lang string, score double, is_toxic boolean"
    )
    expected = [("easy", 0.7), ("mild", 0.4), ("harsh", 0.86), (None, 0.5)]
    assert_same_rows(
        toxicity.fit_language_thresholds(labelled, min_examples=3), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "blockhead"), (2, None)]])
def test_rejects_nothing_without_toxic_labels(spark, rows):
    predictions = toxicity.classify_toxicity(
        documents(spark, rows), labels(spark, [(1, 0)])
    )
    assert_same_rows(
        predictions.select("doc_id", "rejected"),
        [(doc_id, False) for doc_id, _ in rows],
    )
