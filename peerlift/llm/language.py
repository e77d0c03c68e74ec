"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. For each bit, a linear classifier over hashed byte n-grams separates the languages
with that bit set from the rest. Loss-weighted decoding (Escalera et al., 2010) then picks the nearest codeword,
weighting each bit by its classifier's accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    posexplode_outer,
    sequence,
    xxhash64,
)

from peerlift.llm.batches import (
    bounded_slices,
    byte_lengths,
    flatten_bytes,
    limit_batch_bytes,
    broadcast_model,
)
from peerlift.llm.columns import uniform
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.ordering import top_n_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"

NGRAM_BYTES = 4
FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)
BYTES_AT_ONCE = 1 << 17

MAX_EXHAUSTIVE_LANGUAGES = 6
CODE_TRIALS = 200
SPARE_DRAWS = 50
EXAMPLES_PER_SHARD = 1_000
RIDGE = 0.1
TEMPERATURE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A model with a -1/+1 codeword per language (`code`), a classifier per bit (`weights`) and their `reliability`."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Predict the language of each full `text`, returning `doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous`.

        A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go to the first
        language in code point order. Text that is null or contains no letters is labelled `und` with score 0, as is
        all text if the model has no languages. Rows with a null or duplicate id are processed normally. Other
        columns are ignored, and empty input returns an empty result.
        """
        limit_batch_bytes(documents.sparkSession)
        model = broadcast_model(documents.sparkSession, self)

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
                labels, scores, gaps = model.value.decode(
                    bit_margins(batch["text"], model.value.weights), has_letter
                )
                predictions = {
                    "lang_pred": labels,
                    "score": scores,
                    "ambiguous": gaps < min_score_gap,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

        contains_letter = coalesce(col("text").rlike(LETTER), lit(False))
        texts = documents.select("doc_id", "text", contains_letter.alias("has_letter"))
        id_field = texts.select("doc_id").schema.toDDL()
        return texts.mapInArrow(
            predict_partition,
            f"{id_field}, lang_pred string, score double, ambiguous boolean",
        )

    def decode(
        self, margins: np.ndarray, has_letter: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the best language, its score and the gap to the second-best score for each row of `margins`.

        The best language is the one with the lowest weighted exponential loss.
        """
        probs = np.zeros((len(margins), len(self.languages) + 2))
        if self.languages:
            pos_weights = self.reliability * (self.code > 0)
            neg_weights = self.reliability * (self.code < 0)
            losses = np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T
            exp_scores = np.exp(
                (losses.min(axis=1, keepdims=True) - losses) / TEMPERATURE
            )
            probs[:, 1:-1] = (
                has_letter[:, None] * exp_scores / exp_scores.sum(axis=1, keepdims=True)
            )
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        return (
            pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1)),
            best,
            best - second_best,
        )


def fit_language_model(
    labelled: DataFrame, examples_per_language: int = 2_000, max_languages: int = 1_000
) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter in `text`, deduplicating texts per language.

    Regularized least-squares classifiers are fitted on each shard of the sample, then averaged.

    Args:
        examples_per_language: Size of the uniform sample drawn from each language's distinct texts.
        max_languages: Raise ValueError if the input has more languages. This bounds the sample and model size.
    """
    valid_rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    hashed = valid_rows.select("lang", xxhash64("text").alias("hash"), "text")
    sample = _sample_per_language(
        hashed.select("lang", "hash"), examples_per_language, max_languages
    )
    sizes = dict(sample.groupBy("lang").count().collect())
    languages = sorted(sizes)
    code = build_codewords(len(sizes))
    if not languages:
        return LanguageModel([], code, np.zeros((FEATURES, 1), np.float32), code)

    # Replicate the examples of languages with fewer examples than shards, so every shard contains every language.
    n_shards = math.ceil(sum(sizes.values()) / EXAMPLES_PER_SHARD)
    size = F.count("*").over(Window.partitionBy("lang"))
    label = array_position(lit(languages), col("lang")) - 1
    shard_ids = sequence((col("place") - 1) % n_shards, lit(n_shards - 1), size)
    assignments = sample.select(
        "lang", "hash", label.alias("label"), shard_ids.alias("shards")
    )
    texts = hashed.join(broadcast(assignments), ["lang", "hash"]).dropDuplicates(
        ["lang", "hash"]
    )
    features = _pack_features("text").alias("features")
    examples = materialize_parquet(
        texts.select("label", "hash", "shards", features), "language-examples"
    )
    weights = _fit_bits(examples, code)
    return LanguageModel(
        languages, code, weights, _compute_bit_reliability(examples, code, weights)
    )


def _sample_per_language(hashes: DataFrame, size: int, max_languages: int) -> DataFrame:
    """Sample up to `size` distinct hashes per `lang`, ranked in `place`. Rows are downsampled before sorting."""
    distinct = materialize_parquet(hashes.distinct(), "language-texts")
    counts = distinct.groupBy("lang").count()
    if counts.count() > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    sample_key = uniform(col("hash"))
    candidates = distinct.join(broadcast(counts), "lang").filter(
        sample_key * col("count") <= 2 * size + SPARE_DRAWS
    )
    return materialize_parquet(
        top_n_per_group(
            candidates.drop("count"), ["lang"], [sample_key], size, "place"
        ),
        "language-sample",
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/+1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 1))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    balanced_split = np.where(np.arange(n_languages) % 2, 1.0, -1.0)
    columns = np.tile(balanced_split[:, None], math.ceil(10 * math.log2(n_languages)))
    trials = (rng.permuted(columns, axis=0) for _ in range(CODE_TRIALS))
    return min(
        trials, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of feature vectors: the square roots of each text's relative hashed lowercase n-gram counts."""
    for chunk in bounded_slices(byte_lengths(texts) + FEATURES // 8, BYTES_AT_ONCE):
        lowercased = pc.utf8_lower(texts[chunk].cast(pa.string()).fill_null(""))
        padded = pc.binary_join_element_wise(
            " ", lowercased, " " * (NGRAM_BYTES - 1), ""
        )
        data, offsets = flatten_bytes(padded)
        counts = np.zeros(len(padded) * FEATURES, np.float32)
        for start in range(0, len(data), BYTES_AT_ONCE):
            counts += _count_ngrams(
                data[start : start + BYTES_AT_ONCE + NGRAM_BYTES - 1], offsets - start
            )
        counts = counts.reshape(len(padded), FEATURES)
        yield np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _count_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the n-grams in `data` per text and feature, skipping those that start in a text's trailing padding."""
    n_starts = max(len(data) - NGRAM_BYTES + 1, 0)
    n_bins = (len(offsets) - 1) * FEATURES
    bin_offsets = np.repeat(
        np.arange(0, n_bins, FEATURES), np.diff(offsets.clip(0, n_starts))
    )
    padding = (offsets[1:, None] - np.arange(1, NGRAM_BYTES)).ravel()
    bin_offsets[padding[(padding >= 0) & (padding < n_starts)]] = n_bins
    hashes = np.zeros(n_starts, np.uint32)
    bins = np.empty((NGRAM_BYTES, n_starts), np.int64)
    for i in range(NGRAM_BYTES):
        hashes = (hashes + data[i : i + n_starts] + np.uint32(1)) * HASH_MULTIPLIER
        np.add(bin_offsets, hashes >> (32 - FEATURE_BITS), out=bins[i])
    return np.bincount(bins.ravel(), minlength=n_bins)[:n_bins]


def bit_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute each classifier's margin for one or more texts.

    Each text is scored separately so that results do not depend on batching.
    """
    return np.array(
        [row @ weights for features in ngram_features(texts) for row in features], float
    )


def _pack_features(text_col: str) -> Column:
    @arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for features in ngram_features(texts)
            for row in features.astype(np.float16)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return pack(text_col)


def _unpack_features(features: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(features)[0]
        .view(np.float16)
        .reshape(-1, FEATURES)
        .astype(np.float32)
    )


def _fit_bits(examples: DataFrame, code: np.ndarray) -> np.ndarray:
    """Fit a ridge classifier per bit and return the (features, bits) weight matrix, averaged across shards."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("label", "ascending"), ("hash", "ascending")])
        features = _unpack_features(shard["features"].combine_chunks())
        duals = np.linalg.solve(
            features @ features.T + RIDGE * np.eye(len(shard)),
            code[shard["label"].to_numpy()],
        )
        weights = (features.T @ duals.astype(np.float32)).ravel()
        return pa.table({"cell": np.arange(len(weights)), "weight": weights})

    shards = (
        examples.withColumn("shard", explode("shards")).drop("shards").groupBy("shard")
    )
    fitted = shards.applyInArrow(fit_shard, "cell long, weight float").groupBy("cell")
    mean_weights = fitted.agg(
        avg(col("weight").cast("decimal(18, 9)")).cast("float").alias("weight")
    ).toArrow()
    return mean_weights.sort_by("cell")["weight"].to_numpy().reshape(FEATURES, -1)


def _compute_bit_reliability(
    examples: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy on each language's examples, normalized to sum to 1 per language."""
    classifiers = broadcast_model(examples.sparkSession, weights)

    @arrow_udf("array<boolean>")
    def predict_bits(features: pa.Array) -> pa.Array:
        chunks = (
            features[start : start + EXAMPLES_PER_SHARD]
            for start in range(0, len(features), EXAMPLES_PER_SHARD)
        )
        rows = [
            row
            for chunk in chunks
            for row in _unpack_features(chunk) @ classifiers.value > 0
        ]
        return pa.array(rows, pa.list_(pa.bool_()))

    predictions = examples.select(
        "label", posexplode_outer(predict_bits("features")).alias("bit", "is_set")
    )
    correct_counts = np.ones(code.shape)
    for label, bit, is_set, count in (
        predictions.groupBy("label", "bit", "is_set").count().collect()
    ):
        correct_counts[label, bit] += count * (is_set == (code[label, bit] > 0))
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
