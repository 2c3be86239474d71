"""Language identification with a nearest-centroid classifier.

Each text is represented as a normalised TF-IDF vector of character n-grams of length one to three. Each language has
several centroids, fitted with spherical k-means, to allow for variation in register, script and text length.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected if that similarity is
much lower than for training texts of similar length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit

from tillbook.llm.arrays import lengths_to_segment_ids, run_starts
from tillbook.llm.batches import (
    SLICE_BYTES,
    Columns,
    flatten_lists,
    list_array,
    map_batches,
    map_slices,
    slice_batches,
    to_python_strings,
)
from tillbook.llm.corpus import (
    ROW_KEY_SCHEMA,
    balanced_sample,
    limit_sample,
    row_key,
    checkpoint_rows,
    text_or_empty,
    anti_join_on_row_key,
)
from tillbook.llm.words import SEPARATOR, normalise_texts, letters
from tillbook.sources.workspace import release

UNDETERMINED = "und"
MAX_SAMPLE_SIZE = 4_000

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_K_MEANS_STEPS = 6
# Texts are compared within power-of-two buckets of letter count.
_N_LENGTH_BUCKETS = 32


@dataclass(frozen=True)
class GramCounts:
    """Sparse hashed n-gram counts for a batch of texts; ``offsets`` marks the boundaries between texts."""

    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "GramCounts":
        """Count the within-word n-grams of each full text, padding every word with a space on both sides."""
        codes, text_offsets = normalise_texts(texts, letters())
        key_dtype = np.min_scalar_type(len(texts) << _FEATURE_BITS)
        key_prefixes = np.repeat(
            np.arange(len(texts), dtype=key_dtype) << _FEATURE_BITS,
            np.diff(text_offsets),
        )
        is_letter = codes != SEPARATOR
        in_word_masks = [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        keys = []
        for char_offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[char_offset:]
            ) * np.uint32(0x9E3779B1)
            keys.append(
                (key_prefixes[: len(hashes)] | hashes >> 32 - _FEATURE_BITS)[
                    in_word_masks[char_offset]
                ]
            )
        sorted_keys = np.sort(np.concatenate(keys))
        first_indices = run_starts(sorted_keys)
        unique_keys = sorted_keys[first_indices]
        offsets = np.searchsorted(
            unique_keys >> _FEATURE_BITS, np.arange(len(texts) + 1, dtype=key_dtype)
        )
        return cls(
            (unique_keys & _N_FEATURES - 1).astype(np.int32),
            np.diff(first_indices, append=len(sorted_keys)),
            offsets,
        )

    @classmethod
    def stored_in(cls, table: pa.Table) -> "GramCounts":
        """Load n-gram counts from the ``features`` and ``counts`` list columns of an Arrow table."""
        (features, offsets), (counts, _) = (
            flatten_lists(table[name].combine_chunks())
            for name in ("features", "counts")
        )
        return cls(features, counts, offsets)

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return each entry's TF-IDF weight, using sublinear term frequency and L2 normalisation per text."""
        weights = (1 + np.log(self.counts.astype(np.float32))) * idf[self.features]
        lengths = np.diff(self.offsets)
        norms = np.sqrt(
            np.bincount(
                lengths_to_segment_ids(lengths), weights * weights, len(lengths)
            )
        )
        return weights / np.repeat(norms.astype(np.float32), lengths)

    def cosines(self, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each text and each column of ``centroids``."""
        bounds = pairwise(self.offsets.tolist())
        return np.array(
            [
                weights[start:end] @ centroids.take(self.features[start:end], 0)
                for start, end in bounds
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model holding per-feature IDF, unit-norm centroids (one per column) and their language labels."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]

    def nearest(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the nearest centroid's language and cosine similarity per text, or ``und`` and 0 if it has no letters."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        ngrams = GramCounts.of(texts)
        similarities = ngrams.cosines(ngrams.unit_weights(self.idf), self.centroids)
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        predictions = [
            self.languages[index] if is_valid else UNDETERMINED
            for index, is_valid in zip(similarities.argmax(1), has_letter)
        ]
        return predictions, np.where(
            has_letter, similarities.max(1).astype(np.float64).round(6).clip(0, 1), 0
        )


def fit_languages(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    max_sample: int = MAX_SAMPLE_SIZE,
) -> LanguageModel:
    """Fit a model on the (``doc_id``, ``text``, ``lang``) rows that have a non-null language and at least one letter.

    Document frequencies are computed over all such rows. Centroids are fitted on a sample of up to ``max_sample`` full
    texts, balanced across languages.
    """
    train_df = labelled_df.select(
        "doc_id", text_or_empty().alias("text"), col("lang").cast("string")
    ).dropna(subset="lang")
    has_letter = col("text").rlike(r"\p{L}")
    idf = _inverse_document_frequencies(train_df.filter(has_letter).select("text"))

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams = GramCounts.of(to_python_strings(batch["text"]))
        list_columns = (
            list_array(values, ngrams.offsets)
            for values in (ngrams.features, ngrams.counts)
        )
        return batch["draw"], batch["lang"], *list_columns

    balanced_df = balanced_sample(train_df, "lang", row_key(), max_sample).filter(
        has_letter
    )
    counts_df = map_slices(
        balanced_df,
        count_ngrams,
        "draw double, lang string, features array<int>, counts array<int>",
    )
    checkpointed_df = checkpoint_rows(counts_df)
    sample_df = limit_sample(checkpointed_df, max_sample)

    # Filter with a coarse model first, or a few mislabelled texts would get their own centroid inside their true language's cluster.
    coarse_model = _clustered(
        sample_df, LanguageModel(idf, np.zeros((_N_FEATURES, 0), np.float32), []), 1
    )
    model = _clustered(sample_df, coarse_model, centroids_per_language)
    release(checkpointed_df)
    return model


def identify_languages(
    documents_df: DataFrame,
    learn_from: Column | None = None,
    min_relative_cosine: float = 0.35,
    centroids_per_language: int = 4,
    max_sample: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Train on the documents that have a ``lang`` and match ``learn_from``, then classify all by their full ``text``.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (cosine similarity to the nearest centroid),
    ``rejected`` and ``row_key``. A text is rejected if its score is below ``min_relative_cosine`` times the mean score
    of all training documents of similar length; it is still assigned the nearest language.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. With no training data, all other
    texts are also ``und`` but are not rejected. Ties are broken by language sort order. Duplicate rows count separately
    and get the same prediction, ids may be null, other columns are ignored, and empty input produces an empty result.
    """
    is_training_row = col("lang").isNotNull() & (
        lit(True) if learn_from is None else learn_from
    )
    model = fit_languages(
        documents_df.filter(is_training_row), centroids_per_language, max_sample
    )
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)

    def classify_batch(batch: pa.RecordBatch) -> Columns:
        texts = to_python_strings(batch["text"])
        return (
            batch["row_key"],
            batch["is_known"],
            _length_buckets(texts),
            *broadcast_model.value.nearest(texts),
        )

    texts_df = documents_df.select(
        row_key(), is_training_row.alias("is_known"), text_or_empty().alias("text")
    )
    schema = (
        f"{ROW_KEY_SCHEMA}, is_known boolean, band int, lang_pred string, score double"
    )
    scored_df = checkpoint_rows(map_slices(texts_df, classify_batch, schema))
    is_below_threshold = col("score") < min_relative_cosine * get(
        lit(_mean_scores_by_length(scored_df)), "band"
    )
    is_rejected = (col("band") == 0) | is_below_threshold
    return scored_df.select(
        "row_key.doc_id", "lang_pred", "score", is_rejected.alias("rejected"), "row_key"
    )


def drop_rejected_languages(documents_df: DataFrame) -> DataFrame:
    """Drop the rows rejected by :func:`identify_languages`, leaving all columns unchanged."""
    return anti_join_on_row_key(
        documents_df, identify_languages(documents_df).filter("rejected")
    )


def _inverse_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a partition's document frequency per feature, with its total document count at index ``_N_FEATURES``."""
        doc_counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, ["text"], SLICE_BYTES):
            doc_counts[:-1] += np.bincount(
                GramCounts.of(to_python_strings(batch["text"])).features,
                minlength=_N_FEATURES,
            )
            doc_counts[-1] += len(batch)
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    counts_df = (
        map_batches(texts_df, count_documents, "feature int, n bigint")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
    )
    table = counts_df.toArrow()
    doc_counts = np.zeros(_N_FEATURES + 1)
    doc_counts[table["feature"].to_numpy()] = table["n"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _clustered(
    sample_df: DataFrame, previous_model: LanguageModel, centroids_per_language: int
) -> LanguageModel:
    """Fit each language's centroids in a separate task, on the texts whose label matches ``previous_model``'s prediction.

    If none match, fall back to all texts with that label.
    """
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(previous_model)

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        language = group["lang"][0].as_py()
        model = broadcast_model.value
        ngrams = GramCounts.stored_in(group)
        if model.languages:
            nearest_indices = ngrams.cosines(
                ngrams.unit_weights(model.idf), model.centroids
            ).argmax(1)
            matches_label = (
                np.array(model.languages, object)[nearest_indices] == language
            )
            ngrams = (
                GramCounts.stored_in(group.filter(matches_label))
                if matches_label.any()
                else ngrams
            )
        centroids = _spherical_k_means(ngrams, model.idf, centroids_per_language).T
        return pa.table({"lang": [language], "centroids": [centroids.tobytes()]})

    centroid_rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    centroids_by_lang = {
        row.lang: np.frombuffer(row.centroids, np.float32).reshape(-1, _N_FEATURES)
        for row in centroid_rows
    }
    centroids = np.vstack(
        [np.zeros((0, _N_FEATURES), np.float32), *centroids_by_lang.values()]
    ).T.copy()
    return LanguageModel(
        previous_model.idf,
        centroids,
        [language for language, matrix in centroids_by_lang.items() for _ in matrix],
    )


def _spherical_k_means(ngrams: GramCounts, idf: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` unit-norm centroids as columns. Clusters are initialised from text length quantiles."""
    weights = ngrams.unit_weights(idf)
    lengths = np.diff(ngrams.offsets)
    cluster_ids = np.argsort(np.argsort(lengths, kind="stable")) * k // len(lengths)
    for _ in range(_K_MEANS_STEPS):
        flat_indices = ngrams.features.astype(np.int64) * k + np.repeat(
            cluster_ids, lengths
        )
        sums = np.bincount(flat_indices, weights, _N_FEATURES * k).reshape(
            _N_FEATURES, k
        )
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(
            sums[:, norms > 0] / norms[norms > 0], np.float32
        )
        cluster_ids = ngrams.cosines(weights, centroids).argmax(1)
    return centroids


def _length_buckets(texts: Sequence[str]) -> np.ndarray:
    """Return each text's length bucket: the bit length of its count of letters and marks, or 0 if it has no letters."""
    codes, text_offsets = normalise_texts(texts, letters())
    n_letters = np.add.reduceat(codes != SEPARATOR, text_offsets[:-1], dtype=np.int64)
    return np.where(
        [any(map(str.isalpha, text)) for text in texts], np.frexp(n_letters)[1], 0
    )


def _mean_scores_by_length(scored_df: DataFrame) -> list[float]:
    """Return the mean score of training texts per length bucket, falling back to the nearest non-empty bucket."""
    train_df = scored_df.filter(col("is_known") & (col("band") > 0))
    means = dict(
        train_df.groupBy("band").agg(avg(col("score").cast("decimal(7,6)"))).collect()
    )
    nearest_buckets = (
        min(sorted(means), key=lambda other: abs(other - bucket), default=None)
        for bucket in range(_N_LENGTH_BUCKETS)
    )
    return [float(means.get(bucket, 0)) for bucket in nearest_buckets]
