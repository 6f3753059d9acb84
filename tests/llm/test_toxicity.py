import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import gru, queries
from lotlens.llm.tables import read_corpus_table
from lotlens.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    abusive_prose,
    assert_colliding_columns_preserved,
    documents,
    prose,
)

FAST_SETTINGS = ToxicitySettings(rounds=2, steps_per_round=40, batch_windows=48)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(abusive_prose if i % 3 == 0 else prose)(i, 150) for i in range(300)]
    labels = [
        *((i, int(i % 3 == 0)) for i in range(300)),
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, [*texts, None], clashing=("label",)),
        make_labels_df(spark, labels),
        FAST_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_outputs = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, mask, traced=True)[1], d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6):
                values[index] += step
                losses.append(gru.forward(weights, inputs, mask)[0] @ d_outputs)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_generalizes_to_unseen_documents_and_suffixes(model):
    clean = [
        prose(seed, random.Random(seed).randint(5, 600)) for seed in range(1000, 1200)
    ]
    toxic = [
        abusive_prose(seed, 300, endings=("ish", "ward")) for seed in range(2000, 2100)
    ]
    scores = np.array([score for score, _ in model.score(pa.array(clean + toxic))])
    assert (scores[:200] >= 0.5).mean() <= 0.02 and (scores[200:] >= 0.5).mean() >= 0.95


@pytest.mark.parametrize("place", [0, 47, 48, 100_000, 200_000])
def test_detects_toxic_passage_at_any_position_in_long_text(model, place):
    words = ["an"] * 200_000
    words[place:place] = abusive_prose(1, 3).split()
    ((score, peak_word_index),) = model.score(pa.array([" ".join(words)]))
    assert score > 0.5 and abs(peak_word_index - place) <= model.settings.window


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 500_000,
        abusive_prose(1, 50),
        abusive_prose(1, 50),
    ]
    docs = documents(spark, texts, [*range(9), None, 1], (*COLLIDING_COLUMNS, "score"))
    result = score_toxicity(docs, model)
    rows = result.collect()
    assert len(rows) == len(texts)
    assert all(
        row.score
        == pytest.approx(model.score(pa.array([row.text or ""]))[0][0], abs=1e-4)
        for row in rows
    )
    assert_colliding_columns_preserved(result)
    assert (
        drop_toxic(docs, model).columns == docs.columns
        and drop_toxic(docs, model).count() == len(texts) - 2
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, ["some words", None])
    assert (
        drop_toxic(
            docs, train_toxicity(docs, make_labels_df(spark, labels), FAST_SETTINGS)
        ).count()
        == 2
    )


def test_query_ranks_held_out_documents(spark, data_dir):
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    toxic, clean = (
        np.array([row.score for row in rows if row.held_out and row.toxic == label])
        for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.85
