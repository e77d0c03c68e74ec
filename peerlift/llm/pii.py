"""Detect PII with rules and bootstrapped context patterns, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The one or two words on either side
of a candidate identifier are its patterns. As in Snowball (Agichtein and Gravano, 2000), confidence propagates
iteratively between patterns and instances, and the trusted patterns detect identifiers that no rule covers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from peerlift.llm.columns import (
    find_matches,
    row_key,
    shingles,
    text_or_empty,
    evaluate_once,
)
from peerlift.llm.pii_spans import (
    BASE_ENTITY_TYPES,
    IDENTIFIER,
    drop_overlapping_spans,
    find_spans,
    mask_spans,
)
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import salted_join
from peerlift.session import get_broadcast_limit

ENTITY_TYPES = (*BASE_ENTITY_TYPES, IDENTIFIER)
CONTEXT_WORD = r"\p{L}++"

# Maximum number of trusted patterns (at most two words each) to inline as literals in the query plan.
MAX_INLINE_PATTERNS = 10_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for learning trusted patterns.

    Attributes:
        passes: Maximum number of scoring iterations. With 0, only the rules apply.
        min_support: Minimum number of distinct known instances per pattern. Duplicate documents add no support.
        min_confidence: Minimum mean confidence of a pattern's distinct instances, counting unknown ones as 0.
        min_selectivity: Minimum fraction of a phrase's occurrences that must be adjacent to a candidate
            identifier. This filters out generic phrases like "of the".
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.5


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its full `text`.

    A span has a `kind`, and a `start` and an exclusive `end` in code points. Spans are ordered by kind (email, ip,
    card, phone, identifier), then by start. Spans from different rules may overlap; discovered identifiers never
    do. Null and empty texts have no spans. Rows with a null or duplicate id are treated like any other. Other
    columns are ignored, and an empty table gives an empty result.
    """
    mentions = materialize_parquet(find_mentions(documents), "mentions")
    trusted = learn_patterns(documents, mentions, config)
    return _join_spans(documents, struct("doc_id"), mentions, trusted).select(
        "row.doc_id", "spans"
    )


def redact(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Mask each `find_personal_data` span in `text`, preserving all rows and columns. Null texts stay null.

    The trusted patterns are inlined so texts can be masked map-side. If there are too many patterns to inline,
    the texts are joined to their spans instead, which requires a shuffle.
    """
    mentions = materialize_parquet(find_mentions(documents), "mentions")
    trusted = learn_patterns(documents, mentions, config)
    if trusted.count() <= min(
        MAX_INLINE_PATTERNS, get_broadcast_limit(documents.sparkSession)
    ):
        trusted_names = [
            name for name, in trusted.select(_pattern_name(col("pattern"))).collect()
        ]
        with_spans = documents.select(
            struct("*").alias("row"), _find_accepted_spans(trusted_names).alias("spans")
        )
    else:
        with_spans = _join_spans(documents, struct("*"), mentions, trusted)
    masked = col("row").withField("text", mask_spans(col("row.text"), col("spans")))
    return with_spans.select(masked.alias("row")).select("row.*")


def find_mentions(documents: DataFrame) -> DataFrame:
    """Extract the seeds and the candidate identifiers that overlap no seed, deduplicated per document `key`.

    Each mention has a span, a hash of its value (`instance`), its context `patterns`, and a source row count (`rows`).
    """
    spans = _merge_with_seed_spans(find_spans(text_or_empty(), IDENTIFIER))
    prefiltered = documents.filter(col("text").rlike(IDENTIFIER.hint))
    exploded = prefiltered.select(row_key("text").alias("key"), "text").select(
        "key", inline_outer(spans)
    )
    instance = xxhash64(lower("value")).alias("instance")
    patterns = _extract_context_patterns(col("before"), col("after")).alias("patterns")
    mentions = exploded.filter(isnotnull("kind")).select(
        "key", "kind", "start", "end", instance, patterns
    )
    mention_counts = mentions.groupBy(*mentions.columns).agg(count("*").alias("rows"))
    return mention_counts.withColumn("is_seed", col("kind") != IDENTIFIER.name)


def learn_patterns(
    documents: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each trusted `pattern` and its `confidence`, learned from the corpus-wide pattern-instance graph."""
    occurrences = mentions.select("instance", explode("patterns").alias("pattern"))
    selective = _find_selective_patterns(documents, mentions, config)
    edges = materialize_parquet(
        salted_join(occurrences.distinct(), selective, ["pattern"]), "pattern-graph"
    )
    seeds = mentions.filter("is_seed").select("instance", lit(1.0).alias("confidence"))
    trusted = edges.select("pattern", lit(0.0).alias("confidence")).limit(0)
    for _ in range(0 if edges.isEmpty() else config.passes):
        propagated = salted_join(edges, trusted, ["pattern"]).select(
            "instance", "confidence"
        )
        instances = (
            seeds.union(propagated)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        # Smooth with one extra unknown instance, so patterns with little evidence get lower confidence.
        confidence = F.round(F.sum("confidence") / (count("*") + 1), 9)
        by_pattern = salted_join(edges, instances, ["instance"], "left").groupBy(
            "pattern"
        )
        scores = by_pattern.agg(
            confidence.alias("confidence"), count("confidence").alias("support")
        )
        is_trusted = (col("confidence") >= config.min_confidence) & (
            col("support") >= config.min_support
        )
        trusted = materialize_parquet(
            scores.filter(is_trusted).drop("support"), "trusted-patterns"
        )
    return trusted


def _find_seed_spans() -> Column:
    return concat(
        *[find_spans(text_or_empty(), entity_type) for entity_type in BASE_ENTITY_TYPES]
    )


def _merge_with_seed_spans(candidates: Column) -> Column:
    """Return the seed spans in `text`, followed by the `candidates` that overlap none of them."""
    return evaluate_once(
        _find_seed_spans(),
        lambda seeds: concat(seeds, drop_overlapping_spans(candidates, seeds)),
    )


def _find_accepted_spans(trusted_names: list[str]) -> Column:
    """Return the seed spans in `text` and the candidate identifiers that match a trusted pattern."""

    def has_trusted_pattern(span: Column) -> Column:
        patterns = _extract_context_patterns(span["before"], span["after"])
        return exists(
            patterns, lambda pattern: _pattern_name(pattern).isin(trusted_names)
        )

    if not trusted_names:
        return _find_seed_spans()
    return _merge_with_seed_spans(
        F.filter(find_spans(text_or_empty(), IDENTIFIER), has_trusted_pattern)
    )


def _join_spans(
    documents: DataFrame, row: Column, mentions: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Join each document's `row` to the `spans` of its seeds and of its mentions that match a `trusted` pattern."""
    candidates = mentions.filter(~col("is_seed")).withColumn(
        "pattern", explode("patterns")
    )
    discovered = salted_join(candidates, trusted, ["pattern"], "left_semi")
    type_order = array_position(
        array(*[lit(entity_type.name) for entity_type in ENTITY_TYPES]), col("kind")
    )
    sorted_spans = sort_array(
        collect_set(struct(type_order, struct("kind", "start", "end").alias("span")))
    )
    accepted = mentions.filter("is_seed").unionByName(discovered.drop("pattern"))
    spans = accepted.groupBy("key").agg(sorted_spans["span"].alias("spans"))
    rows = documents.select(row_key("text").alias("key"), row.alias("row"))
    return salted_join(rows, spans, ["key"], "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )


def _pattern_name(pattern: Column) -> Column:
    return concat_ws(":", pattern["side"], pattern["phrase"])


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Extract the unigram and bigram immediately `before` and `after` a span."""
    before, after = (
        find_matches(lower(side), CONTEXT_WORD) for side in (before, after)
    )
    phrases = {
        "before": [F.slice(before, -length, length) for length in (1, 2)],
        "after": [F.slice(after, 1, length) for length in (1, 2)],
    }
    patterns = [
        struct(lit(side).alias("side"), array_join(words, " ").alias("phrase"))
        for side in phrases
        for words in phrases[side]
    ]
    return F.filter(
        array_distinct(array(*patterns)), lambda pattern: pattern["phrase"] != ""
    )


def _find_selective_patterns(
    documents: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each `pattern` that has at least `min_support` distinct instances and meets `min_selectivity`."""
    by_pattern = mentions.select(
        "instance", "rows", explode("patterns").alias("pattern")
    ).groupBy("pattern")
    counts = by_pattern.agg(
        F.sum("rows").alias("uses"), count_distinct("instance").alias("instances")
    )
    supported = materialize_parquet(
        counts.filter(col("instances") >= config.min_support), "supported-patterns"
    )
    supported = supported.withColumn("phrase", col("pattern.phrase"))

    def append_bigrams(words: Column) -> Column:
        return when(
            size(words) > 1, concat(words, shingles(words, 2, lambda bigram: bigram))
        ).otherwise(words)

    ngrams = evaluate_once(
        find_matches(lower(text_or_empty()), CONTEXT_WORD), append_bigrams
    )
    phrases = documents.select(explode_outer(ngrams).alias("phrase"))
    if supported.count() <= get_broadcast_limit(documents.sparkSession):
        phrases = phrases.join(
            broadcast(supported.select("phrase")), "phrase", "left_semi"
        )
    occurrences = supported.join(phrases.groupBy("phrase").count(), "phrase")
    return occurrences.filter(
        col("uses") >= config.min_selectivity * col("count")
    ).select("pattern")
