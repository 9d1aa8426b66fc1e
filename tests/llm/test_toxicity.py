# The abusive texts in this file are synthetic test data.
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from stockstrata.llm.corpus import sample_by_hash
from stockstrata.llm.label_model import LabelModel
from stockstrata.llm.queries import toxicity_scores
from stockstrata.llm.toxicity import train_toxicity
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_words,
    make_df,
    with_edge_cases,
    generate_text,
    read_dataset_rows,
)


def labels(spark, rows):
    return make_df(spark, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}), rows)


def predict_toxic(spark, model, *texts):
    scores = collect_by_id(model.score(make_documents(spark, enumerate(texts))))
    return [scores[doc_id] >= 0.5 for doc_id in range(len(texts))]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.2], [0.02, 0.05, 0.03, 0.1, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    combinations, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(combinations, np.full(len(counts), np.nan), counts)
    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.precisions == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.08
    )
    assert model.posterior(np.array([[False] * 4 + [True] * 3]))[0] < 0.05
    assert ((model.posterior(votes) >= 0.5) == true_labels).mean() > 0.95


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    predictions = collect_by_id(toxicity_scores(spark, str(data_dir)))
    true_labels = dict(read_dataset_rows(data_dir, "labels", "doc_id", "toxic"))
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = np.array(
        [
            (toxic, predictions[doc_id][2])
            for doc_id, toxic in true_labels.items()
            if predictions[doc_id][0]
        ]
    )
    recall, precision = held_out.all(axis=1).sum() / held_out.sum(axis=0)
    assert recall >= 0.88 and precision >= 0.95

    flipped_labels = [
        1 - toxic if predictions[doc_id][0] else toxic
        for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    rerun_scores = collect_by_id(toxicity_scores(spark, str(tmp_path)), "score")
    assert rerun_scores == pytest.approx(
        {doc_id: row[1] for doc_id, row in predictions.items()}, abs=1e-4
    )


def test_weak_supervision_learns_words_not_covered_by_labeling_functions(spark):
    toxic_phrases = [
        "pathetic idiot zorblax",
        "worthless scum zorblax",
        "shut up, stupid vermin zorblax",
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {toxic_phrases[doc_id % 3] if doc_id < 60 else 'thanks'}",
        )
        for doc_id in range(400)
    ]
    model = train_toxicity(make_documents(spark, docs))
    assert predict_toxic(
        spark, model, "what a Zorblax!", "a vile moron and filth", "many thanks"
    ) == [True, True, False]


def test_learns_unknown_language_from_labels_without_overfitting_to_near_duplicates(
    spark,
):
    duplicated_text = generate_text("copied", 80)
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {'grukka' + generate_text(-doc_id, 1) if doc_id < 40 else ''}",
        )
        for doc_id in range(400)
    ]
    docs += [
        (doc_id, f"{replace_words(duplicated_text, doc_id, 1)} grukkast")
        for doc_id in range(400, 500)
    ]
    labels_df = labels(
        spark, [(doc_id, int("grukka" in text)) for doc_id, text in docs]
    )
    model = train_toxicity(make_documents(spark, docs), labels_df)
    assert predict_toxic(
        spark, model, "ein grukkalo", " ".join(duplicated_text.split()[:20])
    ) == [True, False]


@pytest.mark.parametrize(
    ("rows", "size"), [(0, 5), (3, 5), (200_000, 1), (200_000, 1000)]
)
def test_sample_by_hash_returns_rows_with_smallest_hashes(spark, rows, size):
    ids_df = spark.range(rows, numPartitions=7).toDF("doc_id")
    assert sample_by_hash(ids_df, size).collect() == ids_df.orderBy(
        xxhash64("doc_id")
    ).take(size)


def test_edge_case_rows(spark, as_at_scale):
    docs = [
        (1, None),
        (2, ""),
        (3, f"{generate_text('long', 200_000)} worthless idiot scum"),
    ]
    docs += [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {'worthless idiot scum' * (doc_id < 30)}",
        )
        for doc_id in range(10, 200)
    ]
    docs = with_edge_cases(make_documents(spark, docs))
    labels_df = with_edge_cases(
        labels(spark, [(1, 0), (2, None), (10, 1), (10, 0), (999, 1)])
    )
    scores = collect_by_id(train_toxicity(docs, labels_df, sample_size=150).score(docs))
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    assert sorted(doc_id for doc_id, score in scores.items() if score >= 0.5) == [
        3,
        *range(10, 30),
    ]


def test_empty_table(spark):
    model = train_toxicity(make_documents(spark, []), labels(spark, []))
    assert model.score(make_documents(spark, [])).collect() == []
    assert predict_toxic(spark, model, None, "hello") == [False, False]
