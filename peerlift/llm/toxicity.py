"""Toxicity classification using k-nearest neighbors (k-NN) with TF-IDF cosine similarity.

With a full vocabulary, neighbors would match on topic and language rather than toxicity. The vocabulary is therefore
restricted to words associated with the toxic label, and all other words map to one out-of-vocabulary (OOV) term.
The OOV term distinguishes an isolated match in a long text from the same match in a short one. Votes are weighted
by inverse distance and calibrated to probabilities by a logistic regression fitted on leave-one-out votes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_union,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from peerlift.llm.batches import list_lengths, lengths_to_offsets, broadcast_model
from peerlift.llm.block_max import BlockMaxIndex, SparseRows
from peerlift.llm.columns import (
    find_matches,
    row_key,
    shingles,
    uniform,
    text_or_empty,
    evaluate_once,
)
from peerlift.llm.storage import materialize_parquet

TERM = r"[\p{L}\p{M}\p{N}]++"
NEIGHBOR = "struct<doc_id: long, cosine: double, toxic_share: double>"
PREDICTION_SCHEMA = f"score double, terms array<string>, neighbors array<{NEIGHBOR}>"

# Vocabulary selection thresholds: the minimum G statistic (p = 0.0001) and the minimum odds ratio for toxicity.
# Significance alone is not enough: in large samples, even words that only correlate with text length are significant.
MIN_ASSOCIATION = 15.1
MIN_ODDS_RATIO = 6

# Each vote is weighted by 1 / (cosine distance + DISTANCE_OFFSET).
DISTANCE_OFFSET = 0.01
NEAR_COPY_SHINGLE = 5
CALIBRATION_RIDGE = 0.02
CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class TermSpace:
    """A `vocabulary` and its inverse document frequencies. The last `idf` entry is for the OOV term."""

    vocabulary: list[str]
    idf: np.ndarray

    def vectors(self, bags: pa.StructArray) -> SparseRows:
        """Convert `bag_of_terms` values to L2-normalized vectors with weights (1 + ln tf) * idf."""
        hits = bags.field("hits")
        word_counts = bags.field("words").to_numpy()
        hit_counts = list_lengths(hits)
        num_terms = len(self.idf)
        term_ids = pc.index_in(
            hits.flatten(), pa.array(self.vocabulary, hits.type.value_type)
        ).to_numpy()
        rows = np.arange(len(bags))
        hit_indices = np.repeat(rows, hit_counts) * num_terms + term_ids
        oov_indices = (rows + 1) * num_terms - 1
        flat_indices, counts = np.unique(
            np.r_[hit_indices, oov_indices], return_counts=True
        )
        counts[flat_indices % num_terms == num_terms - 1] = word_counts - hit_counts
        row_ids, term_ids = np.divmod(flat_indices[counts > 0], num_terms)
        tfidf = (1 + np.log(counts[counts > 0])) * self.idf[term_ids]
        norms = np.sqrt(np.bincount(row_ids, tfidf**2, len(bags)))
        return SparseRows(
            lengths_to_offsets(np.bincount(row_ids, minlength=len(bags))),
            term_ids,
            tfidf / norms[row_ids],
        )


class ToxicityModel:
    """A k-NN classifier. Examples with identical vectors share one index entry, whose vote is their toxic fraction."""

    def __init__(
        self, space: TermSpace, examples: pa.Table, num_neighbors: int
    ) -> None:
        self.space, self.neighbors = space, num_neighbors
        vectors = space.vectors(examples["bag"].combine_chunks())
        labels = examples["toxic"].to_numpy().astype(float)
        unique_indices, entry_ids = vectors.distinct()
        unique_vectors = vectors.take(unique_indices)
        self.index = BlockMaxIndex(unique_vectors, len(space.idf))
        self.doc_ids = examples["doc_id"].to_numpy()[unique_indices]
        # A trailing sentinel entry with no examples represents a missing neighbor.
        self.counts = np.bincount(entry_ids, minlength=len(unique_indices) + 1)
        self.toxic_counts = np.bincount(entry_ids, labels, len(unique_indices) + 1)

        nearest, cosines, _ = self.index.search(unique_vectors, num_neighbors + 1)
        nearest = nearest[entry_ids]
        cosines = cosines[entry_ids]
        is_self = nearest == entry_ids[:, None]
        votes = self._votes(
            cosines,
            self.counts[nearest] - is_self,
            self.toxic_counts[nearest] - is_self * labels[:, None],
        )
        self.calibration = _fit_logistic(votes, labels)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, toxicity `score` from 0 to 1, and supporting `terms` and `neighbors`.

        The score is based on the full `text` only. Null text or text without words has no neighbors and scores 0.
        Ties between neighbors are broken deterministically. Rows with a null or duplicate id are scored normally.
        Other columns are ignored, and an empty input returns an empty result.
        """
        return documents.select(
            "doc_id", self._verdict(documents).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_clean(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score below `threshold`, preserving all columns."""
        return documents.filter(self._verdict(documents)["score"] < threshold)

    def _verdict(self, documents: DataFrame) -> Column:
        model = broadcast_model(documents.sparkSession, self)

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_udf(bags: pa.Array) -> pa.Array:
            return model.value.judge(bags)

        return predict_udf(bag_of_terms(_tokenize(), self.space.vocabulary))

    def judge(self, bags: pa.StructArray) -> pa.StructArray:
        """Return a `PREDICTION_SCHEMA` struct for each `bag_of_terms` value."""
        vectors = self.space.vectors(bags)
        unique_indices, inverse_indices = vectors.distinct()
        nearest, cosines, _ = self.index.search(
            vectors.take(unique_indices), self.neighbors
        )
        nearest = nearest[inverse_indices]
        cosines = cosines[inverse_indices]
        votes = self._votes(cosines, self.counts[nearest], self.toxic_counts[nearest])
        scores = np.where(nearest[:, 0] >= 0, _logistic(votes @ self.calibration), 0.0)

        entry_ids = nearest[nearest >= 0]
        fields = [
            self.doc_ids[entry_ids],
            cosines[nearest >= 0],
            self.toxic_counts[entry_ids] / self.counts[entry_ids],
        ]
        structs = pa.StructArray.from_arrays(
            fields, ["doc_id", "cosine", "toxic_share"]
        )
        neighbors = pa.ListArray.from_arrays(
            lengths_to_offsets((nearest >= 0).sum(axis=1)).astype(np.int32), structs
        )
        return pa.StructArray.from_arrays(
            [scores, bags.field("hits"), neighbors], ["score", "terms", "neighbors"]
        )

    def _votes(
        self, cosines: np.ndarray, counts: np.ndarray, toxic_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibration features per query: an intercept term and the neighbors' weighted toxic vote share."""
        is_neighbor = (counts > 0) & (np.cumsum(counts > 0, axis=1) <= self.neighbors)
        weights = is_neighbor / (1 - cosines + DISTANCE_OFFSET)
        toxic_weight = (weights * toxic_counts / np.maximum(counts, 1)).sum(axis=1)
        total_weight = np.where(is_neighbor.any(axis=1), weights.sum(axis=1), 1)
        return np.column_stack([np.ones(len(cosines)), toxic_weight / total_weight])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    num_neighbors: int = 15,
) -> ToxicityModel:
    """Fit a model on `documents` joined to `labels` on the integer `doc_id`, using `toxic` (1 or 0) as the label.

    Label rows with a null `doc_id` or `toxic` are ignored, and conflicting labels resolve to toxic. Document
    frequencies are computed over all documents. With no training examples, every text scores 0.

    Args:
        max_examples: Maximum number of labelled documents to sample uniformly. This bounds the model size.
        max_terms: Maximum vocabulary size.
    """
    examples = _sample_examples(documents, labels, max_examples)
    vocabulary = _select_toxic_terms(examples, max_terms)
    space = TermSpace(vocabulary, _compute_idf(documents, vocabulary))
    bag = bag_of_terms(col("words"), vocabulary).alias("bag")
    bags = examples.select(
        col("key.doc_id").cast("long").alias("doc_id"), "toxic", bag, "key"
    )
    # Sort so that examples with the same terms are adjacent in the index, which tightens the block-max bounds.
    return ToxicityModel(
        space,
        bags.orderBy(sort_array("bag.hits"), "key.content").drop("key").toArrow(),
        num_neighbors,
    )


def bag_of_terms(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a struct of the in-vocabulary tokens (`hits`) and the total token count (`words`)."""

    def build_bag(tokens: Column) -> Column:
        hits = F.filter(tokens, lambda token: token.isin(*vocabulary))
        return struct(hits.alias("hits"), size(tokens).alias("words"))

    return evaluate_once(words, build_bag)


def _tokenize() -> Column:
    return find_matches(lower(text_or_empty()), TERM)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` labelled documents, returning `key`, `toxic` and `words`.

    Exact and near duplicates are removed so that a frequently repeated toxic text does not make all its words look
    toxic. Deduplication is approximate: near duplicates usually share their minimum or maximum shingle hash.
    """
    is_toxic = F.max(col("toxic").cast("int") != 0).alias("toxic")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(is_toxic)
    )
    matched_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_key = uniform(col("doc_id"))
    candidates = matched_labels.filter(sample_key * matched_labels.count() <= 2 * limit)
    sample = candidates.orderBy(sample_key).limit(limit)
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    row_id = monotonically_increasing_id().alias("row")
    indexed = labelled.select(row_key("text").alias("key"), "toxic", "text", row_id)
    texts = materialize_parquet(indexed, "toxicity-examples")

    hashes = shingles(_tokenize(), NEAR_COPY_SHINGLE, xxhash64)
    hash_bounds = evaluate_once(
        hashes, lambda arr: array(array_min(arr), array_max(arr))
    ).alias("extremes")
    deduped = texts.select(
        struct("key.content", "key.doc_id", "row", "toxic", hash_bounds).alias(
            "example"
        )
    )
    for dedup_key in (
        col("example.doc_id"),
        col("example.extremes")[0],
        col("example.extremes")[1],
    ):
        deduped = (
            deduped.groupBy(dedup_key, "example.toxic")
            .agg(F.min("example").alias("example"))
            .select("example")
        )
    row_ids = materialize_parquet(deduped.select("example.row"), "toxicity-rows")
    return texts.join(broadcast(row_ids), "row").select(
        "key", "toxic", _tokenize().alias("words")
    )


def _select_toxic_terms(examples: DataFrame, limit: int) -> list[str]:
    """Select words that are significantly overrepresented in toxic examples, using the G-test (Dunning, 1993).

    A toxic example with none of these words adds its top-scoring word, so it can be distinguished from clean examples.
    """
    total, toxic_total = examples.agg(count("*"), count_if("toxic")).first()
    if not 0 < toxic_total < total:
        return []
    by_word = examples.select(
        "toxic", explode_outer(array_distinct("words")).alias("word")
    ).groupBy("word")
    counts = by_word.agg(
        count("*").alias("with_word"), count_if("toxic").alias("toxic")
    ).dropna()
    prior = toxic_total / total

    def g_statistic(toxic_count: Column, n: Column) -> Column:
        cells = ((toxic_count, prior), (n - toxic_count, 1 - prior))
        return sum(
            when(observed > 0, 2 * observed * log(observed / (n * p))).otherwise(0.0)
            for observed, p in cells
        )

    toxic_count = col("toxic")
    doc_freq = col("with_word")
    association = g_statistic(toxic_count, doc_freq) + g_statistic(
        toxic_total - toxic_count, total - doc_freq
    )
    has_high_odds = toxic_count * (1 - prior) >= MIN_ODDS_RATIO * prior * (
        doc_freq - toxic_count
    )
    candidates = materialize_parquet(
        counts.filter(has_high_odds).select(association.alias("association"), "word"),
        "toxic-words",
    )

    def get_top_terms(words: DataFrame, n: int) -> list[str]:
        return [
            row["word"] for row in words.orderBy(desc("association"), "word").take(n)
        ]

    significant = get_top_terms(
        candidates.filter(col("association") >= MIN_ASSOCIATION), limit
    )
    unmatched = examples.filter(
        col("toxic") & (size(bag_of_terms(col("words"), significant)["hits"]) == 0)
    )
    doc_words = unmatched.select(
        "key", explode_outer(array_distinct("words")).alias("word")
    )
    fallback = (
        doc_words.join(candidates, "word")
        .groupBy("key")
        .agg(F.max(struct("association", "word")).alias("best"))
    )
    return sorted(
        significant
        + get_top_terms(fallback.select("best.*").distinct(), limit - len(significant))
    )


def _compute_idf(documents: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Compute the smoothed IDF, 1 + ln((1 + document count) / (1 + document frequency)), in a single pass."""
    oov_term, doc_count_term = " other", " any"

    def get_distinct_terms(bag: Column) -> Column:
        oov_marker = when(bag["words"] > size(bag["hits"]), oov_term)
        return array_union(bag["hits"], array(oov_marker, lit(doc_count_term)))

    terms = documents.select(
        explode_outer(
            evaluate_once(bag_of_terms(_tokenize(), vocabulary), get_distinct_terms)
        ).alias("term")
    )
    counts = dict(terms.groupBy("term").count().collect())
    doc_freqs = np.array([counts.get(term, 0) for term in [*vocabulary, oov_term]])
    return 1 + np.log((1 + counts.get(doc_count_term, 0)) / (1 + doc_freqs))


def _logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    ridge = CALIBRATION_RIDGE * np.eye(features.shape[1])
    for _ in range(CALIBRATION_STEPS):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - ridge @ coefficients
        )
    return coefficients
