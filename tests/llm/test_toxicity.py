"""Test positive-unlabelled (PU) learning on a synthetic corpus that uses nonsense words as toxic terms."""

import numpy as np
import pytest

from tenorbook.llm import toxicity
from tenorbook.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    pu_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
)

TOXIC_WORDS = ["grokk", "Zblörf", "snarg"]


def make_document_text(doc_id: int) -> str:
    return random_text(doc_id, 40, vocabulary=2000) + (
        f" {TOXIC_WORDS[doc_id % 3]}!" if doc_id % 10 == 0 else ""
    )


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(
        spark,
        [
            *((n, make_document_text(n)) for n in range(3000)),
            *edge_case_rows("harmless"),
        ],
    )


@pytest.fixture(scope="module")
def confirmed(spark):
    """Positive-only labels for a quarter of the toxic documents, plus duplicates, nulls and an orphan label."""
    labels = [
        *((n, 1) for n in range(0, 3000, 40)),
        (0, 1),
        (None, 1),
        (5, None),
        (-7, 1),
    ]
    return spark.createDataFrame(labels, "doc_id long, toxic int").selectExpr(
        "*", "'extra' AS text"
    )


@pytest.fixture(scope="module")
def model(documents, confirmed):
    return train_toxicity_model(documents, confirmed, prior=0.1)


def test_detects_unlabelled_and_unseen_toxic_documents(spark, model):
    scored_rows = score_toxicity(
        make_documents_df(
            spark, [(n, make_document_text(n).upper()) for n in range(2000, 4000)]
        ),
        model,
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 10 == 0) for row in scored_rows)


def test_pu_risk_matches_supervised_risk_and_clamps_negative_class_risk_at_zero():
    margins = np.random.default_rng(0).normal(size=100)
    is_toxic = np.arange(100) < 20
    risk, gradients = pu_risk(margins, is_toxic, np.ones(100, bool), prior=0.2)
    assert risk == pytest.approx(
        np.mean(1 / (1 + np.exp(np.where(is_toxic, margins, -margins))))
    )
    assert (
        pu_risk(margins + 1e-6 * gradients, is_toxic, np.ones(100, bool), 0.2)[0] > risk
    )

    overfit_margins = np.where(is_toxic, 9.0, -9.0)
    risk, gradients = pu_risk(overfit_margins, is_toxic, ~is_toxic, prior=0.2)
    assert 0 <= risk < 1e-3 and (gradients[is_toxic] > 0).all()


def test_training_caps_sample_size_and_estimates_prior_from_labels(
    spark, documents, monkeypatch
):
    fit_args, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity, "_fit", lambda *args: fit_args.extend(args) or original_fit(*args)
    )
    labels = spark.range(1000).selectExpr("id AS doc_id", "id % 10 = 0 AS toxic")
    train_toxicity_model(
        documents, labels, training=TrainingConfig(max_toxic=50, max_unlabelled=500)
    )
    sample, _, prior, _ = fit_args
    assert 450 < len(sample) <= 550 and prior == pytest.approx(0.1, abs=0.001)


def test_handles_edge_case_rows_and_single_toxic_word_in_long_text(spark, model):
    rows = edge_case_rows("grokk")
    filtered_df = drop_toxic(make_documents_df(spark, rows), model)
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        row for row in rows if "grokk" not in (row[1] or "")
    )
    assert_extra_columns_kept(filtered_df)


def test_empty_tables(spark, documents, confirmed, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    for tables in ((documents, confirmed.limit(0)), (documents.limit(0), confirmed)):
        assert (
            score_toxicity(
                make_documents_df(spark, [(1, "grokk")]), train_toxicity_model(*tables)
            )
            .first()
            .score
            == 0
        )
