"""Toxicity classifier trained with positive-unlabelled (PU) learning.

No text is assumed to be non-toxic. The negative-class risk is estimated as the risk on unlabelled texts minus the
expected contribution of the positives among them, and is clamped at zero (Kiryo et al., "Positive-unlabeled learning
with non-negative risk estimator", 2017). The model is linear in binary word and prefix features. Presence features let
a few abusive words flag even a long text, and repeated-term features cover words that are harmless when used only
occasionally.

Sampling, feature selection and scoring run in Spark. Only the bounded sample is fitted in NumPy.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, pmod, xxhash64

from tenorbook.llm.arrays import (
    mix64,
    counts_to_run_ids,
    lookup_sorted,
    find_runs,
    sort_within_runs,
)
from tenorbook.llm.batches import (
    flatten_list_array,
    to_list_array,
    split_batches,
    with_text_columns,
)
from tenorbook.llm.corpus import (
    skew_safe_join,
    row_key,
    store,
    unique_column_name,
    sanitized_text,
    join_annotations,
)
from tenorbook.llm.words import Words

REJECT_FROM = 0.7

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PREFIX_BYTES = (4, 5, 6, 7)
# A term counts as repeated if it occurs more than once in a text and averages at least one use per this many words.
_INSISTENT_EVERY = 150
_SIEVE_BITS = 20
_SIEVE_SHIFT = np.uint64(64 - _SIEVE_BITS)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits (in distinct texts) and training hyperparameters.

    A feature's likelihood ratio (toxic indicator versus neutral) must be at least `min_odds` times the number of toxic
    examples, because more examples produce more spurious features. Training adds `thinned_copies` copies of each text
    with 50% feature dropout, so that words that usually co-occur each get their own weight. `penalty` is the L2
    regularisation strength. Training stops once `patience` steps have failed to lower the risk by `tolerance`.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 30_000
    max_features: int = 2_048
    min_odds: float = 50.0
    thinned_copies: int = 2
    penalty: float = 0.005
    learning_rate: float = 0.1
    tolerance: float = 1e-5
    patience: int = 50


DEFAULT_TRAINING = TrainingConfig()


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, text indices) for whole words, then for each prefix length."""
    text_idx = counts_to_run_ids(words.counts)
    prefixes = words.heads()
    lengths = words.ends - words.starts
    yield words.hashes(), text_idx
    for length in _PREFIX_BYTES:
        long_enough = np.flatnonzero(lengths >= length)
        yield mix64(prefixes[long_enough] << np.uint64(64 - 8 * length)), text_idx[
            long_enough
        ]


def _extract_features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features with its index: an even hash per term, and that hash + 1 if it is repeated.

    The optional `prefilter` bitmap, indexed by the high bits of the hash, skips terms that cannot be in the vocabulary.
    """
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    for hashes, text_idx in _terms(words):
        if prefilter is not None:
            candidates = np.flatnonzero(
                prefilter[(hashes >> _SIEVE_SHIFT).view(np.int64)]
            )
            hashes = hashes[candidates]
            text_idx = text_idx[candidates]
        hashes = sort_within_runs(hashes & ~np.uint64(1), np.bincount(text_idx))
        starts, term_counts = find_runs(hashes, text_idx)
        repeated = starts[
            (term_counts > 1)
            & (term_counts * _INSISTENT_EVERY >= words.counts[text_idx[starts]])
        ]
        yield hashes[starts], text_idx[starts]
        yield hashes[repeated] + np.uint64(1), text_idx[repeated]


def _lookup_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs, ordered by text. `vocabulary` must be sorted."""
    prefilter = np.zeros(2**_SIEVE_BITS, bool)
    pairs = []
    prefilter[vocabulary >> _SIEVE_SHIFT] = True
    for features, text_idx in _extract_features(texts, prefilter):
        feature_idx = lookup_sorted(vocabulary, features)
        pairs.append(
            (text_idx * len(vocabulary) + feature_idx)[feature_idx < len(vocabulary)]
        )
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(vocabulary), 1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier consisting of sorted feature hashes, their weights and a bias term."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        text_idx, feature_idx = _lookup_features(texts, self.vocabulary)
        return _sigmoid(
            np.bincount(text_idx, self.weights[feature_idx], len(texts)) + self.bias
        )


def pu_risk(
    margins: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and the gradient to descend for each margin.

    A negative-class risk below zero means the model has overfitted the toxic examples. In that case, descending the
    returned gradient raises that estimate back towards zero.
    """
    positive_weights = prior * toxic / toxic.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    negative_weights = unlabelled_weights - positive_weights
    scores = _sigmoid(margins)
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = negative_weights @ scores
    sigmoid_grad = scores * (1 - scores)
    if negative_risk < 0:
        return positive_risk, -negative_weights * sigmoid_grad
    return (
        positive_risk + negative_risk,
        (negative_weights - positive_weights) * sigmoid_grad,
    )


def _apply_feature_dropout(sample: pa.Table, seed: int) -> pa.Table:
    """Drop about half of each text's features, chosen deterministically by hashing the text, feature and seed."""
    feature_idx, counts = flatten_list_array(sample["features"])
    text_idx = counts_to_run_ids(counts)
    keep_mask = (
        mix64(
            mix64(sample["content"].to_numpy() + seed)[text_idx]
            + feature_idx.astype(np.uint64)
        )
        % np.uint64(2)
        == 0
    )
    features = to_list_array(
        feature_idx[keep_mask], np.bincount(text_idx[keep_mask], minlength=len(sample))
    )
    return sample.set_column(
        sample.schema.get_field_index("features"), sample.field("features"), features
    )


def _fit(
    sample: pa.Table, features: int, prior: float, training: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the PU risk with Adam. Weights are kept non-negative so that no word can offset a toxic one."""
    sample = pa.concat_tables(
        [
            sample,
            *(
                _apply_feature_dropout(sample, seed)
                for seed in range(training.thinned_copies)
            ),
        ]
    )
    feature_idx, counts = flatten_list_array(sample["features"])
    text_idx = counts_to_run_ids(counts)
    toxic = sample["toxic"].to_numpy()
    unlabelled = sample["unlabelled"].to_numpy()
    params, lower_bounds = (
        np.append(np.zeros(features), bias)
        for bias in (np.log(prior / (1 - prior)), -np.inf)
    )
    penalty = np.append(np.full(features, training.penalty / len(sample)), 0)
    first_moment, second_moment = np.zeros((2, features + 1))
    best_params = params
    best_risk = np.inf
    steps = 0
    stalled_steps = 0
    while stalled_steps < training.patience:
        margins = np.bincount(text_idx, params[feature_idx], len(sample)) + params[-1]
        risk, margin_grads = pu_risk(margins, toxic, unlabelled, prior)
        risk += penalty @ params**2
        steps = steps + 1
        stalled_steps = stalled_steps + 1
        if risk < best_risk - training.tolerance:
            best_params = params
            best_risk = risk
            stalled_steps = 0
        gradient = (
            np.append(
                np.bincount(feature_idx, margin_grads[text_idx], features),
                margin_grads.sum(),
            )
            + 2 * penalty * params
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**steps)
            / (np.sqrt(second_moment / (1 - 0.999**steps)) + 1e-12)
        )
        params = np.maximum(params - training.learning_rate * direction, lower_bounds)
    return best_params[:-1], best_params[-1]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for feature_hashes, _ in _extract_features(batch["text"]):
            features, doc_freqs = np.unique(feature_hashes, return_counts=True)
            yield pa.record_batch(
                {"feature": features.view(np.int64), "texts": doc_freqs}
            )


def _select_vocabulary(
    sample: DataFrame, prior: float, training: TrainingConfig
) -> np.ndarray:
    """Select the features with the highest log-likelihood ratio of being toxic-only versus neutral."""
    n_toxic, n_other, n_unlabelled = sample.agg(
        *map(count_if, ("toxic", ~col("toxic"), "unlabelled"))
    ).first()
    n_latent_toxic = max(prior * n_unlabelled - (n_unlabelled - n_other), 1)
    # Expected fraction of a feature's texts that are labelled toxic, if it indicates toxicity and if it is neutral.
    p_indicative = n_toxic / (n_toxic + n_latent_toxic)
    p_neutral = n_toxic / (n_toxic + max(n_other, n_latent_toxic))
    toxic_counts, other_counts = (
        sample.filter(col("toxic") == flag)
        .select("text")
        .mapInArrow(_count_features, "feature long, texts long")
        for flag in (True, False)
    )
    weighted = toxic_counts.withColumn(
        "weight", lit(np.log(p_indicative / p_neutral))
    ).unionByName(
        other_counts.withColumn(
            "weight", lit(np.log((1 - p_indicative) / (1 - p_neutral)))
        )
    )
    scored = weighted.groupBy("feature").agg(
        F.round(F.sum(col("texts") * col("weight")), 6).alias("evidence")
    )
    ranked = scored.filter(
        col("evidence") >= np.log(training.min_odds * n_toxic)
    ).orderBy(desc("evidence"), "feature")
    return np.sort(
        ranked.limit(training.max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _sample_by_hash(texts: DataFrame, n_texts: int, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` of the `n_texts` distinct texts by content hash."""
    sample_key = pmod("content", lit(2**40))
    candidates = texts.filter(sample_key < 2**40 * min(1, 1.2 * limit / n_texts))
    return candidates.orderBy(sample_key).limit(limit).select("row_key", "content")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    training: TrainingConfig = DEFAULT_TRAINING,
) -> ToxicityModel:
    """Train with documents labelled 1 in `labels` (`doc_id`, `toxic`) as positives and all documents as unlabelled.

    `prior` is the fraction of toxic texts in the corpus. It defaults to their fraction among the labelled texts, which
    is the only use of labels other than 1; set it explicitly if the labelled texts are not a random sample. Duplicate
    texts count once, and are toxic if any copy is labelled toxic. Null labels and labels with null ids are ignored.
    If there are no toxic examples, the model scores every text 0.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = store(
        doc_labels.agg(F.max(col("toxic").cast("int") == 1).alias("toxic")),
        "toxic-labels",
    )
    doc_hashes = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        xxhash64(sanitized_text()).alias("content"),
    )
    texts = skew_safe_join(doc_hashes, doc_labels, "doc_id").groupBy("content")
    texts = store(
        texts.agg(F.min("row_key").alias("row_key"), F.max("toxic").alias("toxic")),
        "labelled-texts",
    )
    n_texts, n_labelled, n_toxic = texts.agg(
        count("*"), count("toxic"), count_if("toxic")
    ).first()
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    prior = n_toxic / (n_labelled + 1) if prior is None else prior
    if not 0 < prior < 1:
        raise ValueError(f"prior must lie between 0 and 1, not {prior}")

    positives = _sample_by_hash(
        texts.filter("toxic"), n_toxic, training.max_toxic
    ).withColumn("toxic", lit(True))
    unlabelled = _sample_by_hash(texts, n_texts, training.max_unlabelled).withColumn(
        "unlabelled", lit(True)
    )
    sampled_keys = store(
        positives.join(unlabelled, ["row_key", "content"], "full").fillna(False),
        "drawn-texts",
    )
    sample = join_annotations(
        documents.select("doc_id", "text"), sampled_keys, "inner"
    ).withColumn("row_key", row_key())
    sample = sample.dropDuplicates(["row_key"]).select(
        sanitized_text().alias("text"), "content", "toxic", "unlabelled"
    )
    sample = store(sample, "toxicity-sample")
    vocabulary = _select_vocabulary(sample, prior, training)

    def encode(texts: pa.Array) -> list[pa.Array]:
        text_idx, feature_idx = _lookup_features(texts, vocabulary)
        return [
            to_list_array(
                feature_idx.astype(np.int32),
                np.bincount(text_idx, minlength=len(texts)),
            )
        ]

    encoded = (
        with_text_columns(sample, encode, "features array<int>").drop("text").toArrow()
    )
    return ToxicityModel(vocabulary, *_fit(encoded, len(vocabulary), prior, training))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add the toxicity score of each full text as `column`, replacing any existing column of that name.

    The score depends only on `text`. Null and empty texts score the same as a text with no vocabulary features.
    """
    return with_text_columns(
        documents, lambda texts: [pa.array(model.scores(texts))], f"{column} double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_FROM
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        score_toxicity(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
