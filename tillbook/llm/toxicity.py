"""A toxicity classifier regularised against identity-term bias.

Insults often target identity groups, so a plain classifier learns that identity terms are toxic and flags harmless
texts that use them. Here each labelled sentence that mentions a group is paired with counterfactuals that mention
another group or none, and the squared logit difference is added to the loss (counterfactual logit pairing, Garg et al.,
2019).

The model is a sparse logistic regression on the words and prefixes overrepresented in toxic texts. Its weights are
non-negative, so benign vocabulary cannot offset an insult.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, sqrt, struct, try_divide

from tillbook.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, run_starts
from tillbook.llm.batches import (
    Columns,
    flatten_lists,
    list_array,
    map_slices,
    to_python_strings,
)
from tillbook.llm.corpus import (
    balanced_sample,
    collect_sample,
    hash_to_uniform,
    checkpoint_rows,
    text_or_empty,
)
from tillbook.llm.identity_terms import TermSwapper
from tillbook.llm.optimize import minimize
from tillbook.llm.words import Words, letters
from tillbook.operators.joins import with_join_hint
from tillbook.sources.workspace import release

MAX_SAMPLE = 8_000
MAX_PAIRS = 20_000
MAX_FEATURES = 2_000

# Word prefixes approximate stems in any language.
_STEM_LENGTHS = (3, 4, 5, 7)
# Counts are divided by sqrt(word count + this constant), which keeps the features of very short texts in range.
_LENGTH_SMOOTHING = 20
_L1_PENALTY = 0.02
_HASH_FILTER_MASK = np.uint64((1 << 18) - 1)
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<double>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def stored_in(cls, table: pa.Table) -> "SparseRows":
        """Build a matrix from a table's list columns; the inverse of :meth:`as_lists`."""
        (columns, offsets), (values, _) = (
            flatten_lists(table[name].combine_chunks())
            for name in ("columns", "values")
        )
        return cls(
            lengths_to_segment_ids(np.diff(offsets)), columns, values, len(table)
        )

    def as_lists(self) -> tuple[pa.Array, pa.Array]:
        """Return each row's column indices and values as Arrow list arrays."""
        order = np.argsort(self.rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.rows, minlength=self.n_rows))
        return list_array(self.columns[order], offsets), list_array(
            self.values[order], offsets
        )

    def minus(self, other: "SparseRows") -> "SparseRows":
        """Subtract a matrix of the same shape."""
        concatenated = map(
            np.append,
            (self.rows, self.columns, self.values),
            (other.rows, other.columns, -other.values),
        )
        return SparseRows(*concatenated, self.n_rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


@dataclass(frozen=True)
class Lexicon:
    """The sorted hashes of the words and prefixes that a model uses as features."""

    features: np.ndarray

    def measure(self, texts: Sequence[str]) -> SparseRows:
        """Compute sublinear term frequencies for each full text, divided by the square root of its smoothed length."""
        words = Words.of(texts, letters())
        n_columns = max(len(self.features), 1)
        flat_indices = []
        for text_indices, hashes in _iter_feature_hashes(words):
            candidates = np.flatnonzero(
                self._sieve[(hashes & _HASH_FILTER_MASK).view(np.int64)]
            )
            columns = np.searchsorted(self.features, hashes[candidates]).clip(
                max=n_columns - 1
            )
            flat_indices.append(
                (text_indices[candidates] * n_columns + columns)[
                    self.features[columns] == hashes[candidates]
                ]
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, columns = np.divmod(unique_indices, n_columns)
        values = (1 + np.log(counts)) / np.sqrt(
            words.per_text[rows] + _LENGTH_SMOOTHING
        )
        return SparseRows(rows, columns, values, len(texts))

    @cached_property
    def _sieve(self) -> np.ndarray:
        hash_filter = np.zeros(int(_HASH_FILTER_MASK) + 1, bool)
        hash_filter[self.features & _HASH_FILTER_MASK] = True
        return hash_filter


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per lexicon feature and a bias term."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.lexicon.measure(texts).times(self.weights) + self.bias)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 1.0,
    swapper: TermSwapper = TermSwapper(),
    max_sample: int = MAX_SAMPLE,
    max_pairs: int = MAX_PAIRS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a classifier on the full ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses at most ``max_sample`` documents, half of them toxic if enough exist, and ``max_pairs`` counterfactual
    sentence pairs. The sample is reweighted to the true class distribution. ``pairing_weight`` is the strength of
    the counterfactual penalty; 0 gives a plain classifier.

    Null ids and other labels are ignored, and a document with both labels counts as toxic. With a single class or no
    labels, the model gives every text the same score: the fraction of toxic labels, smoothed towards 0.25.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = with_join_hint(
        balanced_sample(doc_labels, "toxic", col("doc_id"), max_sample)
    )
    texts = checkpoint_rows(
        documents.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
    )
    lexicon = _build_toxic_lexicon(texts, max_features)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return (
            batch["draw"],
            batch["toxic"],
            batch["weight"],
            *lexicon.measure(to_python_strings(batch["text"])).as_lists(),
        )

    features = map_slices(
        texts,
        extract_features,
        f"draw double, toxic int, weight double, {_SPARSE_ROW_SCHEMA}",
    )
    examples = collect_sample(features, max_sample)
    deltas = collect_sample(
        _compute_counterfactual_deltas(texts, lexicon, swapper), max_pairs
    )
    release(texts)
    return _fit_logistic_regression(
        lexicon, examples, SparseRows.stored_in(deltas), pairing_weight
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full ``text``, returning ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= 0.5``).

    A null or empty text scores the same as any text without lexicon features. Duplicate rows get the same score, ids
    may be null, other columns are ignored, and empty input gives an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], model.score(to_python_strings(batch["text"]))

    scored = map_slices(
        documents.select("doc_id", text_or_empty().alias("text")),
        score_batch,
        "doc_id bigint, score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _iter_feature_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for whole words, then prefixes. A trailing space distinguishes whole words."""
    text_indices = words.owners()
    lengths = words.ends - words.starts
    yield text_indices, words.hasher.of(words.starts, words.ends + 1)
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        starts = words.starts[long_enough]
        yield text_indices[long_enough], words.hasher.of(starts, starts + length)


def _build_toxic_lexicon(texts: DataFrame, max_features: int) -> Lexicon:
    """Select up to ``max_features`` features significantly overrepresented in toxic texts, by highest z-score."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        text_indices, hashes = map(
            np.concatenate,
            zip(
                *_iter_feature_hashes(
                    Words.of(to_python_strings(batch["text"]), letters())
                )
            ),
        )
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        packed_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | text_indices
        )
        packed_keys = packed_keys[run_starts(packed_keys)]
        is_toxic = batch["toxic"].to_numpy()[packed_keys & 0xFFFFFFFF]
        return (
            encoded.dictionary,
            np.bincount(packed_keys >> 32),
            np.bincount(packed_keys >> 32, is_toxic),
        )

    n_texts, toxic_rate = texts.agg(count("*"), avg("toxic")).first()
    if not n_texts or toxic_rate in (0, 1):
        return Lexicon(np.zeros(0, np.uint64))
    counts = map_slices(
        texts,
        count_doc_frequencies,
        "feature bigint, n bigint, n_toxic double",
        slice_size=1 << 19,
    )
    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    z_score = try_divide(
        n_toxic - n * toxic_rate - 0.5,
        sqrt(n * (1 - n / n_texts) * toxic_rate * (1 - toxic_rate)),
    )
    significant = (
        counts.groupBy("feature")
        .agg(z_score.alias("deviations"))
        .filter(col("deviations") >= 2)
    )
    top_features = (
        significant.orderBy(desc("deviations"), "feature").limit(max_features).collect()
    )
    return Lexicon(
        np.sort(
            np.array([row.feature for row in top_features], np.int64).view(np.uint64)
        )
    )


def _compute_counterfactual_deltas(
    texts: DataFrame, lexicon: Lexicon, swapper: TermSwapper
) -> DataFrame:
    """Return one row per sentence and identity-term swap, with the resulting change in the feature vector."""

    def compute_deltas(batch: pa.RecordBatch) -> Columns:
        batch_texts = to_python_strings(batch["text"])
        words = Words.of(batch_texts, letters())
        matching_indices = np.unique(
            words.owners()[
                np.isin(words.hashes(), Words.of(swapper.terms, letters()).hashes())
            ]
        )
        pairs = [
            pair
            for index in matching_indices
            for pair in swapper.counterfactuals(batch_texts[index])
        ]
        before = [pair[0] for pair in pairs]
        after = [pair[1] for pair in pairs]
        return (
            before,
            after,
            *lexicon.measure(after).minus(lexicon.measure(before)).as_lists(),
        )

    pairs = map_slices(
        texts.select("text"),
        compute_deltas,
        f"before string, after string, {_SPARSE_ROW_SCHEMA}",
    )
    return pairs.select(
        hash_to_uniform(struct("before", "after")).alias("draw"), "columns", "values"
    )


def _fit_logistic_regression(
    lexicon: Lexicon, examples: pa.Table, deltas: SparseRows, pairing_weight: float
) -> ToxicityModel:
    """Minimise log loss plus the pairing and L1 penalties. Weights are squared parameters to keep them non-negative."""
    features = SparseRows.stored_in(examples)
    is_toxic = examples["toxic"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    sample_weights = sample_weights * len(sample_weights) / (sample_weights.sum() or 1)
    n_features = len(lexicon.features)
    pairing_scale = pairing_weight * len(examples) / max(deltas.n_rows, 1)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = parameters[:-1]
        bias = parameters[-1]
        weights = sqrt_weights * sqrt_weights
        logits = features.times(weights) + bias
        logit_deltas = deltas.times(weights)
        errors = sample_weights * (_sigmoid(logits) - is_toxic)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + 2 * np.logaddexp(0, bias)
            - bias / 2
        )
        loss += (
            pairing_scale * (logit_deltas @ logit_deltas) + _L1_PENALTY * weights.sum()
        )
        gradient = features.transposed_times(
            errors, n_features
        ) + 2 * pairing_scale * deltas.transposed_times(logit_deltas, n_features)
        return loss, np.append(
            2 * sqrt_weights * (gradient + _L1_PENALTY),
            errors.sum() + 2 * _sigmoid(bias) - 0.5,
        )

    fitted_parameters = minimize(
        loss_and_gradient, np.append(np.ones(n_features), -2), max_steps=200
    )
    return ToxicityModel(
        lexicon, fitted_parameters[:-1] ** 2, float(fitted_parameters[-1])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
