"""Toxicity classification based on compression distance.

Each text is split into short word windows, and each window is compressed with a toxic and a
non-toxic zstandard dictionary. For each threshold, the features are the rate of windows that the
toxic dictionary compresses at least that many bytes smaller, over both the whole text and its most
toxic passage. Logistic regression maps these features to a probability and is calibrated on
out-of-fold texts, which the dictionaries were not trained on.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, lit

from tripmart.functions.sql import alias_exprs
from tripmart.llm.corpus import read_table, select_texts
from tripmart.llm.filters.dictionaries import EXTRA_WORDS, DictionaryPair
from tripmart.llm.tasks import (
    MAX_SLICE_SIZE,
    configure_arrow_batch_size,
    split_by_size,
    ensure_min_partitions,
)
from tripmart.llm.words import (
    Words,
    expand_ranges,
    split_normalized_words,
    hash_ngrams,
    sorted_distinct,
)
from tripmart.operators.dedup import deduplicate
from tripmart.operators.joins import shuffle_join
from tripmart.operators.materialize import measure

WINDOW_WORDS = 4
PASSAGE_WINDOWS = 64

# Minimum bytes the toxic dictionary must save for a window to count as a hit.
THRESHOLDS = (1, 2, 3, 4, 5)

HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"

_MODEL_SCHEMA = "toxic binary, ordinary binary, weights array<double>"

_NUM_FOLDS = 4
_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 8
_RATE_UNIT = 1 / 200
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A dictionary pair and logistic regression weights: two per threshold, then the intercept."""

    dictionaries: DictionaryPair = DictionaryPair()
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> "ToxicityModel":
        """Fit on a sample, weighting each text by the number of labelled texts it represents."""
        if is_toxic.all() or not is_toxic.any():
            return cls()
        words = Words.concat(
            [
                split_normalized_words(texts[chunk])
                for chunk in split_by_size(texts, MAX_SLICE_SIZE)
            ]
        )
        is_unique = _select_non_duplicates(words, is_toxic)
        words = words.filter(is_unique)
        is_toxic = is_toxic[is_unique]
        row_weights = sample_weights[is_unique]

        features = np.empty((len(is_toxic), 2 * len(THRESHOLDS) + 1))
        for fold in range(_NUM_FOLDS):
            held_out = np.arange(len(is_toxic)) % _NUM_FOLDS == fold
            dictionaries = DictionaryPair.train(
                words.filter(~held_out), is_toxic[~held_out]
            )
            features[held_out] = _extract_features(dictionaries, words.filter(held_out))
        weights = _fit_logistic(features, is_toxic, row_weights / row_weights.mean())
        return cls(DictionaryPair.train(words, is_toxic), tuple(weights.tolist()))

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.weights:
            return np.zeros(len(texts))
        features = _extract_features(self.dictionaries, split_normalized_words(texts))
        return _sigmoid((features * self.weights).sum(axis=1))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 4000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples up to ``sample_texts`` distinct, untruncated texts per class, totalling at most
    ``sample_bytes``. Texts larger than a tenth of that budget are excluded. Sampling is hash-based,
    so training is deterministic. Null labels are ignored, and a text with conflicting labels is
    treated as toxic. If either class has no examples, the model scores every text as 0.
    """
    texts = select_texts(docs).select(
        "*", *alias_exprs(key="xxhash64(text)", bytes="octet_length(text)")
    )
    valid_labels = labels.select(
        "doc_id", *alias_exprs(toxic="int(toxic) != 0")
    ).filter("toxic IS NOT NULL")
    labelled = measure(
        shuffle_join(texts.drop("text"), valid_labels, ["doc_id"], "inner")
        .filter(f"bytes <= {sample_bytes // 10}")
        .groupBy("key")
        .agg(*alias_exprs(toxic="max(toxic)", bytes="max(bytes)")),
        toxic="count_if(toxic)",
    )
    class_dfs = (
        labelled.rows.filter(condition) for condition in ("toxic", "NOT toxic")
    )
    sampled_keys = (
        DataFrame.union(*(df.orderBy("key").limit(sample_texts) for df in class_dfs))
        .select(
            "key",
            "toxic",
            *alias_exprs(filled="sum(bytes) OVER (PARTITION BY toxic ORDER BY key)"),
        )
        .filter(f"filled <= {sample_bytes}")
    )
    sample = deduplicate(texts.join(broadcast(sampled_keys), "key"), ["key"], ["key"])
    class_sizes = np.array(
        [labelled.count - labelled.figures["toxic"], labelled.figures["toxic"]]
    )
    single_group = sample.select("key", "text", "toxic").groupBy()
    model_rows = single_group.applyInArrow(
        lambda table: _fit_in_task(table, class_sizes), _MODEL_SCHEMA
    ).collect()
    if not model_rows:
        return ToxicityModel()
    toxic_dict, ordinary_dict, weights = model_rows[0]
    return ToxicityModel(
        DictionaryPair(bytes(toxic_dict), bytes(ordinary_dict)), tuple(weights)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    Null and empty texts get the same score as a text with no toxic windows. Rows are scored
    independently, so duplicate rows and null ids are preserved.
    """
    return ensure_min_partitions(select_texts(docs)).select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``threshold``, preserving all columns without a join."""
    return ensure_min_partitions(docs).filter(
        _build_score_column(docs.sparkSession, model) < threshold
    )


def train_on_folder(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labels in ``data_dir``, holding out a fifth for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    return train(read_table(spark, data_dir, "documents"), labels)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    scores = score(
        read_table(spark, data_dir, "documents"), train_on_folder(spark, data_dir)
    )
    output_columns = alias_exprs(
        held_out=HOLDOUT_CONDITION, score="score", predicted="int(score >= 0.5)"
    )
    return scores.select("doc_id", *output_columns)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            model.scores(texts[chunk]) for chunk in split_by_size(texts, MAX_SLICE_SIZE)
        ]
        return pa.array(np.concatenate([[], *chunk_scores]))

    configure_arrow_batch_size(spark)
    return arrow_udf(score_batch, "double")(coalesce("text", lit("")))


def _fit_in_task(sample: pa.Table, class_sizes: np.ndarray) -> pa.Table:
    sample = sample.sort_by("key")
    is_toxic = sample["toxic"].to_numpy()
    class_ids = is_toxic.astype(int)
    sample_weights = class_sizes[class_ids] / np.bincount(class_ids)[class_ids]
    model = ToxicityModel.fit(sample["text"].combine_chunks(), is_toxic, sample_weights)
    weights = pa.array([model.weights], pa.list_(pa.float64()))
    return pa.Table.from_pylist([asdict(model.dictionaries)]).append_column(
        "weights", weights
    )


def _select_non_duplicates(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask that excludes near-duplicates, to avoid overfitting to copied texts.

    A text is kept if at most half of its bottom-k shingle sketch was already seen in its class.
    """
    hashes = words.hashes()
    seen = set()
    keep_mask = []
    for label, (start, stop) in zip(is_toxic.tolist(), words.ranges()):
        shingles = sorted_distinct(hash_ngrams(hashes[start:stop], _SHINGLE_WORDS))
        sketch = {(label, shingle) for shingle in shingles[:_SKETCH_SHINGLES].tolist()}
        keep_mask.append(2 * len(sketch & seen) <= len(sketch))
        seen |= sketch
    return np.array(keep_mask)


def _extract_features(dictionaries: DictionaryPair, words: Words) -> np.ndarray:
    """Return each text's log-scaled window hit rates per threshold, plus an intercept term."""
    lengths = np.diff(words.bounds)
    passage_lengths = np.minimum(lengths, PASSAGE_WINDOWS * WINDOW_WORDS)
    windows, text_indices = _extract_windows(words)
    savings, rates = dictionaries.savings(windows), []
    for threshold in THRESHOLDS:
        hits = np.flatnonzero(savings >= threshold)
        # Offset consecutive texts by one passage length so no passage crosses a text boundary.
        positions = hits + text_indices[hits] * PASSAGE_WINDOWS
        max_passage_hits = np.zeros(len(lengths))
        passage_hits = np.searchsorted(
            positions, positions + PASSAGE_WINDOWS
        ) - np.arange(len(hits))
        np.maximum.at(max_passage_hits, text_indices[hits], passage_hits)
        rates.append(
            np.bincount(text_indices[hits], minlength=len(lengths))
            / (lengths + EXTRA_WORDS)
        )
        rates.append(max_passage_hits / (passage_lengths + EXTRA_WORDS))
    return np.column_stack(
        [*np.log1p(np.divide(rates, _RATE_UNIT)), np.ones(len(lengths))]
    )


def _extract_windows(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return all word windows and the index of each window's source text."""
    window_counts = -(-np.diff(words.bounds) // WINDOW_WORDS)
    text_indices, window_indices = expand_ranges(
        np.zeros_like(window_counts), window_counts
    )
    offsets = np.append(
        words.bounds[text_indices] + window_indices * WINDOW_WORDS, len(words.codes)
    )
    windows = pa.ListArray.from_arrays(offsets, words.vocabulary.take(words.codes))
    return pc.binary_join(windows, " "), text_indices


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method.

    The ridge penalty keeps the weights finite when the classes are linearly separable.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        neg_gradient = (
            features.T @ (sample_weights * (labels - probs)) - _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), neg_gradient
        )
        if neg_gradient @ step < 1e-9:
            return weights + step
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    raise ArithmeticError("the calibration did not converge")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
