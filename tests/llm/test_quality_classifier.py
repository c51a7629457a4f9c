"""Test k-NN scores against brute force, and held-out accuracy. Low-quality text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billflow.llm import queries
from billflow.llm.quality_classifier import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_term_weights,
    predict_knn_scores,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, sample, table


def make_low_quality_text(seed):
    return " ".join(f"{word.upper()}!!" for word in random_text(seed, 60).split())


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (n, make_low_quality_text(n) if n % 2 else random_text(n, 60))
        for n in range(100, 160)
    ]
    label_rows = [(n, 1 - n % 2) for n, _ in texts]
    edge_case_labels = [(0, 1), (1, 0), (100, 1), (101, None), (None, 0), (999, 0)]
    return documents(spark, [*texts, texts[0], *edge_case_rows()]), labels(
        spark, label_rows + edge_case_labels
    )


def test_blockwise_knn_scores_match_full_sort():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(5000, 8))
    vectors = rng.normal(size=(500, 8))
    model = QualityModel(np.eye(8), examples, rng.integers(0, 2, 5000))
    expected = []
    for similarities in vectors @ examples.T:
        nearest = np.argsort(similarities)[-7:]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    assert predict_knn_scores(vectors, model, 7) == pytest.approx(expected)


def test_knn_includes_ties_and_falls_back_to_mean_label():
    examples = np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]])
    model = QualityModel(np.eye(2), examples, np.array([1, 0, 0, 1]))
    assert predict_knn_scores(np.array([[1.0, 0], [-1, 0]]), model, 1) == pytest.approx(
        [1 / 3, 1 / 2]
    )


def test_scores_unseen_and_edge_case_rows(spark, training):
    model = fit_quality_model(*training)
    assert len(model.labels) == 60
    rows = [
        *edge_case_rows(),
        (200, random_text(200, 60)),
        (201, make_low_quality_text(201)),
    ]
    docs = documents(spark, rows)
    scored_rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [scores[n] for n in (0, 1, 2)] == [0, 0, 0]
    assert scores[201] < 0.1 and min(scores[200], scores[10]) > 0.9

    filtered_rows = drop_low_quality(docs, model, 0.5).collect()
    assert (
        len(filtered_rows) == sum(row.score >= 0.5 for row in scored_rows)
        and filtered_rows[0].Score == "Score"
    )


def test_fit_respects_max_examples(training):
    assert (
        fit_quality_model(*training, max_examples=9, dimensions=4).examples.shape[0]
        <= 9
    )


def test_empty_tables(spark, training):
    model = fit_quality_model(documents(spark, []), training[1])
    assert score_quality(documents(spark, []), model).collect() == []
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored_rows = score_quality(
        docs, fit_quality_model(docs, labels(spark, []))
    ).collect()
    assert sorted(row.score for row in scored_rows) == [0, 0.5]


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir, tmp_path):
    label_rows = sample(sample_dir, "labels")
    held_out_rows = (r for r in label_rows if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0)
    held_out = {r["doc_id"]: r["quality"] for r in held_out_rows}
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        rows_by_id[r["doc_id"]].held_out == (r["doc_id"] in held_out)
        for r in label_rows
    )
    for label in (0, 1):
        predicted = [
            rows_by_id[n].predicted
            for n, quality in held_out.items()
            if quality == label
        ]
        assert predicted.count(label) >= (0.8, 0.97)[label] * len(predicted)

    flipped_labels = [
        r | {"quality": r["quality"] ^ (r["doc_id"] in held_out)} for r in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(rows_by_id[row.doc_id].score)


def test_scores_are_weighted_average_of_nearest_neighbour_labels(spark, training):
    model = fit_quality_model(*training)
    mixed_rows = [
        (
            n,
            " ".join(
                [random_text(n, 3 * n), *make_low_quality_text(n).split()[3 * n :]]
            ),
        )
        for n in range(21)
    ]
    scored_rows = score_quality(
        documents(spark, mixed_rows), model, neighbours=15
    ).collect()
    for row in scored_rows:
        vector = (
            compute_term_weights(pa.array([row.text]))[0].astype(float)
            @ model.projection
        )
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-15:]
        assert row.score == pytest.approx(
            np.average(model.labels[nearest], 0, similarities[nearest])
        )
    assert any(0 < row.score < 1 for row in scored_rows)
