"""Toxicity scoring with a bidirectional GRU and attention pooling over word and character features.

Each word is represented by its word embedding concatenated with its max-pooled character n-gram embeddings, so
inflected forms unseen in training are still recognized. A text is scored in overlapping windows and gets the maximum
window score, so one abusive passage is not diluted by a long document around it.

Labels apply to documents, not windows. Training therefore alternates between selecting each document's top-scoring
window and fitting on those windows, together with random windows from the clean documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm import gru
from lotlens.llm.arrays import lengths_to_offsets, concat_ranges, lengths_to_row_indices
from lotlens.llm.frames import with_struct_fields
from lotlens.llm.lexicon import Lexicon, WordFeatureIndices, tokenize_words
from lotlens.llm.samples import bounded_sample
from lotlens.llm.shingles import TokenizedTexts, shingle_sets
from lotlens.llm.tasks import (
    WorkerSingleton,
    map_texts,
    iter_text_chunks,
    text_or_empty,
)

THRESHOLD = 0.5

_SCORING_BATCH_SIZE = 256
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.0003
_RANDOM_SHARE = 0.25
_UNCOUNTED_SHARE = 0.3
_WORD_DROPOUT = 0.5
# Probability that a harmless window has a toxic label. Modelling this label noise avoids memorizing wrong labels.
_UNEXPLAINED = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture, training hyperparameters and size limits for the labelled training sample."""

    window: int = 48
    stride: int = 40
    n_embedded: int = 8
    n_hidden: int = 12
    lexicon_size: int = 1_024
    rounds: int = 3
    steps_per_round: int = 100
    batch_windows: int = 96
    max_toxic_documents: int = 1_500
    max_clean_documents: int = 4_500
    max_sample_bytes: int = 24 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window's length, or words would be skipped"
            )


class _SlidingWindows:
    """Overlapping word windows over a batch of texts. A text with no words gets one empty window."""

    def __init__(self, texts: TokenizedTexts, settings: ToxicitySettings):
        n_words = np.diff(texts.offsets)
        n_windows = -(-np.maximum(n_words - settings.window, 0) // settings.stride) + 1
        self.texts = lengths_to_row_indices(n_windows)
        self.firsts = lengths_to_offsets(n_windows)[:-1]
        last_start = np.maximum(n_words - settings.window, 0)[self.texts]
        self.starts = np.minimum(
            concat_ranges(np.zeros_like(n_windows), n_windows) * settings.stride,
            last_start,
        )
        self._words = texts
        self._steps = np.arange(settings.window)[:, None]
        self._places = np.append(texts.places, len(texts.distinct))

    def take(self, window_indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into the distinct words and a non-padding mask, both of shape (time, window)."""
        text_indices = self.texts[window_indices]
        offsets = self._words.offsets
        positions = offsets[text_indices] + self.starts[window_indices] + self._steps
        mask = positions < offsets[text_indices + 1]
        return self._places[np.where(mask, positions, -1)], mask

    def batches(self) -> list[slice]:
        """Split the windows into batches small enough to fit in the CPU cache."""
        return [
            slice(start, start + _SCORING_BATCH_SIZE)
            for start in range(0, len(self.texts), _SCORING_BATCH_SIZE)
        ]

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window, choosing the first on ties."""
        return np.lexsort((-scores, self.texts))[self.firsts]


class _WordEmbeddings:
    """Input embeddings for a set of distinct words. Words masked by ``hidden`` rely on character n-grams only."""

    def __init__(
        self,
        weights: gru.Weights,
        word_features: WordFeatureIndices,
        words: np.ndarray,
        hidden: ArrayLike = False,
    ):
        starts = word_features.gram_offsets[words]
        n_grams = word_features.gram_offsets[words + 1] - starts
        self._word_rows = word_features.word_rows[np.where(hidden, -1, words)]
        self._gram_rows = word_features.gram_rows[concat_ranges(starts, n_grams)]
        self._weights = weights
        self._owners = lengths_to_row_indices(n_grams)
        self._by_characters = np.zeros(
            (len(words), weights["grams"].shape[1]), np.float32
        )
        segment_starts = lengths_to_offsets(n_grams)[:-1][n_grams > 0]
        self._by_characters[n_grams > 0] = np.maximum.reduceat(
            weights["grams"][self._gram_rows], segment_starts
        )
        self.vectors = np.hstack(
            [weights["words"][self._word_rows], self._by_characters]
        )

    def gradients(self, d_vectors: np.ndarray) -> gru.Weights:
        """Compute the gradients of the word and n-gram embedding tables."""
        d_words = np.zeros_like(self._weights["words"])
        d_grams = np.zeros_like(self._weights["grams"])
        d_word_vectors, d_char_vectors = np.hsplit(d_vectors, 2)
        is_maximum = (
            self._weights["grams"][self._gram_rows] == self._by_characters[self._owners]
        )
        np.add.at(d_words, self._word_rows, d_word_vectors)
        np.add.at(d_grams, self._gram_rows, d_char_vectors[self._owners] * is_maximum)
        return {"words": d_words, "grams": d_grams}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network with its lexicon."""

    settings: ToxicitySettings
    lexicon: Lexicon
    weights: gru.Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
    ) -> "ToxicityModel":
        """Fit on texts with 0/1 labels. If either class is missing, the model scores every text as non-toxic."""
        rng = np.random.default_rng(settings.seed)
        tokenized = tokenize_words(texts)
        pa.default_memory_pool().release_unused()
        # Hold some clean texts out of the lexicon counts so the network sees words that look abusive only by chance.
        is_counted = (labels == 1) | (rng.random(len(labels)) >= _UNCOUNTED_SHARE)
        lexicon = Lexicon.fit(
            tokenized, np.where(is_counted, labels, -1), settings.lexicon_size
        )
        weights = gru.init_weights(2 * settings.n_embedded, settings.n_hidden, rng)
        for name, evidence in (
            ("words", np.append(lexicon.word_evidence, 0)),
            ("grams", lexicon.gram_evidence),
        ):
            weights[name] = rng.normal(
                0, 0.01, (len(evidence), settings.n_embedded)
            ).astype(np.float32)
            weights[name][:, 0] = evidence
        model = cls(settings, lexicon, weights)
        if 0 < labels.sum() < len(labels):
            model._train(
                _SlidingWindows(tokenized, settings),
                lexicon.spell(tokenized.distinct),
                labels,
                rng,
            )
            # Training samples toxic and clean documents equally, so adjust the bias to the sample's class prior.
            weights["output_bias"] += np.log(labels.mean() / (1 - labels.mean()))
        else:
            weights["output"][:], weights["output_bias"][:] = 0, -10
        return model

    def _vectors(self, word_features: WordFeatureIndices) -> np.ndarray:
        return _WordEmbeddings(
            self.weights, word_features, np.arange(len(word_features.word_rows))
        ).vectors

    def _logits(
        self, windows: _SlidingWindows, word_features: WordFeatureIndices
    ) -> np.ndarray:
        vectors = self._vectors(word_features)
        batches = map(windows.take, windows.batches())
        return np.concatenate(
            [
                gru.forward(self.weights, vectors.take(words, 0), mask)[0]
                for words, mask in batches
            ]
        )

    def _train(
        self,
        windows: _SlidingWindows,
        word_features: WordFeatureIndices,
        labels: np.ndarray,
        rng: Generator,
    ) -> None:
        settings = self.settings
        optimizer = gru.Adam(self.weights)
        learning_rates = dict.fromkeys(self.weights, _LEARNING_RATE) | dict.fromkeys(
            ("words", "grams"), _EMBEDDING_LEARNING_RATE
        )
        n_random = int(_RANDOM_SHARE * settings.batch_windows)
        n_top = (settings.batch_windows - n_random) // 2
        clean_windows = np.flatnonzero(labels[windows.texts] == 0)
        # The network is untrained in the first round, so rank windows by their word with the strongest evidence.
        evidence = self._vectors(word_features).max(1)
        initial_scores = np.concatenate(
            [evidence[windows.take(batch)[0]].max(0) for batch in windows.batches()]
        )
        for round_no in range(settings.rounds):
            top_windows = windows.highest(
                self._logits(windows, word_features) if round_no else initial_scores
            )
            pools = (
                (top_windows[labels == 1], n_top),
                (top_windows[labels == 0], n_top),
                (clean_windows, n_random),
            )
            for _ in range(settings.steps_per_round):
                sampled = np.concatenate(
                    [rng.choice(pool, count) for pool, count in pools]
                )
                gradients = self._gradients(
                    *windows.take(sampled),
                    labels[windows.texts[sampled]],
                    word_features,
                    rng,
                )
                optimizer.step(gradients, learning_rates)
            learning_rates = {name: rate / 2 for name, rate in learning_rates.items()}

    def _gradients(
        self,
        words: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        word_features: WordFeatureIndices,
        rng: Generator,
    ) -> gru.Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        distinct, inverse = np.unique(words, return_inverse=True)
        embeddings = _WordEmbeddings(
            self.weights,
            word_features,
            distinct,
            hidden=rng.random(len(distinct)) < _WORD_DROPOUT,
        )
        logits, trace = gru.forward(
            self.weights, embeddings.vectors[inverse], mask, traced=True
        )
        scores = gru.sigmoid(logits)
        targets = labels * scores / (_UNEXPLAINED + (1 - _UNEXPLAINED) * scores)
        d_logits = ((scores - targets) / len(labels)).astype(np.float32)
        gradients, d_inputs = gru.backward(self.weights, trace, d_logits)
        d_vectors = [
            np.bincount(inverse.ravel(), feature)
            for feature in d_inputs.reshape(inverse.size, -1).T
        ]
        return gradients | embeddings.gradients(np.array(d_vectors, np.float32).T)

    def score(self, texts: pa.Array) -> list[tuple[float, int]]:
        """Return each text's score and the word offset of its top-scoring window."""
        tokenized = tokenize_words(texts)
        windows = _SlidingWindows(tokenized, self.settings)
        logits = self._logits(windows, self.lexicon.spell(tokenized.distinct))
        top_windows = windows.highest(logits)
        return list(
            zip(
                gru.sigmoid(logits[top_windows].astype(float)).tolist(),
                windows.starts[top_windows].tolist(),
            )
        )


def _training_sample(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample whole labelled texts up to the limits into one partition, ordered independently of input partitioning."""
    doc_labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = dict(doc_labels.groupBy("label").count().collect())
    toxic, clean = (
        bounded_sample(
            doc_labels.where(F.col("label") == label),
            "doc_id",
            limit,
            counts.get(label, 0),
        )
        for label, limit in (
            (1, settings.max_toxic_documents),
            (0, settings.max_clean_documents),
        )
    )
    sample = (
        texts.join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    sample = sample.where(F.octet_length("text") <= settings.max_sample_bytes // 8)
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(F.xxhash64("text"))
    )
    return sample.withColumn("bytes", cumulative_bytes).where(
        F.col("bytes") <= settings.max_sample_bytes
    )


def _fit_on_sample(
    batches: Iterable[pa.RecordBatch], settings: ToxicitySettings
) -> ToxicityModel:
    """Fit after dropping near-duplicates, whose harmless words would otherwise look predictive."""
    deduplicated = {}
    for chunk in iter_text_chunks(batches):
        # Near-duplicates usually share their minimum shingle hash.
        for text, label, shingles in zip(
            chunk["text"], chunk["label"].to_pylist(), shingle_sets(chunk["text"], 5)
        ):
            deduplicated.setdefault((label, shingles[:1].tobytes()), text)
    texts = pa.array(deduplicated.values(), pa.string())
    labels = np.array([label for label, _ in deduplicated], int)
    deduplicated.clear()
    return ToxicityModel.fit(texts, labels, settings)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on a sample of the labelled documents, capped by the document and byte limits in ``settings``.

    Rows with a null id or label are skipped, as are texts larger than an eighth of the byte limit. A document with
    multiple labels is toxic if any label is. Text is the only feature. A single task trains and returns only the model.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    labels = labels.select(
        F.col(id_col).alias("doc_id"),
        F.col(label_col).cast("boolean").cast("int").alias("label"),
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [cloudpickle.dumps(_fit_on_sample(batches, settings))]}
        )

    model_rows = (
        _training_sample(texts, labels, settings)
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return (
        cloudpickle.loads(model_rows[0].model)
        if model_rows
        else _fit_on_sample([], settings)
    )


def _build_toxicity_column(
    spark: SparkSession, model: ToxicityModel, text_col: str
) -> Column:
    shared = WorkerSingleton(spark, lambda: model)
    return map_texts(
        text_col,
        {"score": "double", "worst_word": "bigint"},
        lambda texts: shared.get().score(texts),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_word``, the word offset of the top-scoring window, without a shuffle.

    Every window is scored regardless of text length, and ties go to the first. Null or empty text is scored as an
    empty window. Duplicate rows are preserved, existing columns pass through unless they share a name with one of
    the two new columns, and empty input produces empty output.
    """
    return with_struct_fields(
        docs, _build_toxicity_column(docs.sparkSession, model, text_col)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, leaving the schema unchanged."""
    return docs.where(
        _build_toxicity_column(docs.sparkSession, model, text_col).score < threshold
    )
