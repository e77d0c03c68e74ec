"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Every document first gets one guaranteed copy for each time its whole source fits into the source's target. The
remainder is sampled without replacement. Documents of similar size form a stratum with a fixed sample size, and
those with the lowest ratio of random odds to inclusion odds are selected. Since sizes vary little within a
stratum, the sampled word count is close to the target regardless of which documents are selected.

The sample reduces to one cutoff per stratum, which each document is compared against map-side.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from peerlift.llm.columns import WORD, row_key, uniform, text_or_empty
from peerlift.llm.selection import replicate_rows
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import lookup_join
from peerlift.operators.ordering import with_row_number
from peerlift.session import get_broadcast_limit

# Adds a non-negative `weight` to a table with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

STRATA_PER_DOUBLING = 4
STRATUM = ["group", "band"]


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
        weight_array = array(*[lit(float(weight)) for weight in weights])
        return numbered.withColumn(
            "weight", weight_array[((col("place") - 1) % len(weights)).cast("int")]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A weighted sample of `corpus`, created by `sample_mix`.

    Attributes:
        sizes: The `key`, `group` and `size` of each corpus row, and its `repeat` index among rows with that key.
        design: The guaranteed copies (`certain`), `sample_size` and sampling `cutoff` of each stratum.
    """

    corpus: DataFrame
    sizes: DataFrame
    design: DataFrame
    length_bias: float
    seed: int

    def plan(self) -> DataFrame:
        """Return each row's `doc_id`, `size` in words, `source_size`, `target`, words `taken`, `copies` and `key`."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        with_copies = self._with_copies(self.sizes)
        return with_copies.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "key",
        )

    def documents(self) -> DataFrame:
        """Return the same rows as `apply_mix` on the corpus and `plan`, usually without shuffling the texts.

        A cutoff cannot distinguish duplicate rows. If only some duplicates of a key were sampled, that key's rows
        are joined to the plan. If there are too many such keys to broadcast, the whole corpus is joined instead.
        """
        plan = self.plan()
        is_uneven = F.min("copies") < F.max("copies")
        by_key = plan.groupBy("key").agg(is_uneven.alias("is_uneven"))
        uneven_keys = materialize_parquet(
            by_key.filter("is_uneven").select("key"), "unevenly-drawn"
        )
        num_uneven_keys = uneven_keys.count()
        if num_uneven_keys > get_broadcast_limit(plan.sparkSession):
            return apply_mix(self.corpus, plan)

        first_repeat = lit(0).cast("long").alias("repeat")
        rows = self.corpus.select(
            *_key_group_and_size(), first_repeat, struct("*").alias("row")
        )
        with_copies = self._with_copies(
            rows.join(broadcast(uneven_keys), "key", "left_anti")
        )
        mixed = with_copies.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")
        if not num_uneven_keys:
            return mixed
        uneven_rows, uneven_plan = (
            df.join(broadcast(uneven_keys), "key", "left_semi") for df in (rows, plan)
        )
        return mixed.union(apply_mix(uneven_rows.select("row.*"), uneven_plan))

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        rows = lookup_join(_stratify(sizes, self.length_bias), self.design, STRATUM)
        is_sampled = coalesce(
            _pareto_order(self.seed) <= col("cutoff"), col("sample_size") > 0
        )
        return rows.withColumn("copies", col("certain") + is_sampled.cast("long"))


def sample_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 42,
) -> Mix:
    """Sample the number of copies of each row. The result depends on the rows and the seed, not on row order.

    A null text has size 0, and documents of size 0 get only the guaranteed copies. Null counts as its own source.
    Rows with a null or duplicate id are sampled individually; which of several identical rows is selected is
    unspecified. Other columns are ignored, and an empty table gives an empty mix.

    Args:
        share: Total word budget as a multiple of the corpus word count, allocated to the sources by weight.
        max_copies: Caps each target at this multiple of its source's size. The excess is redistributed by weight.
        length_bias: Exponent from 0 to 1. A document's inclusion probability scales with its size to this power.
    """
    if share < 0 or max_copies < 1 or not 0 <= length_bias <= 1:
        raise ValueError(
            "The share must not be negative, max_copies must be positive, and length_bias from 0 to 1"
        )
    projected = documents.select(
        *_key_group_and_size(), spark_partition_id().alias("origin")
    )
    sizes = materialize_parquet(
        _number_duplicates(materialize_parquet(projected, "document-sizes")),
        "numbered-sizes",
    )
    stratified = _stratify(sizes, length_bias)

    totals = stratified.groupBy(*STRATUM).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("words"),
        _deterministic_sum(col("measure")).alias("measures"),
        _deterministic_sum(col("measure") * col("size")).alias("measured_words"),
    )
    strata = materialize_parquet(totals, "strata")
    sources = weighting(
        strata.groupBy("group.source").agg(F.sum("words").alias("source_size"))
    )
    design = materialize_parquet(
        _allocate_sample_sizes(
            strata, compute_source_targets(sources, share, max_copies)
        ),
        "sample-design",
    )
    cutoffs = _compute_cutoffs(lookup_join(stratified, design, STRATUM), seed)
    return Mix(
        documents,
        sizes,
        materialize_parquet(design.join(cutoffs, STRATUM, "left"), "sample-cutoffs"),
        length_bias,
        seed,
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in a `Mix.plan`, preserving all columns.

    Rows with the same id, text and source are treated as interchangeable.
    """
    return replicate_rows(documents, row_key("text", "source"), plan)


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`: its `weight` times a common scale, capped at `max_copies` times its `source_size`.

    The scale increases until the excess from capped sources is redistributed among the others.
    """
    weight = zeroifnull("weight").cast("double")
    cap = col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        sums = [
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            _deterministic_sum(when(~is_capped, weight)),
        ]
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(zeroifnull, sums)
        ).first()
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _key_group_and_size() -> list[Column]:
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    return [
        row_key("text", "source").alias("key"),
        struct("source").alias("group"),
        size.alias("size"),
    ]


def _stratify(sizes: DataFrame, length_bias: float) -> DataFrame:
    """Add each row's size bucket (`band`, -1 if it has no words) and sampling weight (`measure`)."""
    band = coalesce(floor(log2("size") * STRATA_PER_DOUBLING), lit(-1))
    return sizes.withColumns({"band": band, "measure": F.pow("size", length_bias)})


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number rows sharing a `key` so each is sampled separately. Hot keys are split by input partition (`origin`)."""
    preceding = (
        Window.partitionBy("key")
        .orderBy("origin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("before", zeroifnull(F.sum("count").over(preceding)))
    )
    repeat_index = explode(sequence("before", col("before") + col("count") - 1))
    return counts.select("key", "group", "size", repeat_index.alias("repeat"))


def _deterministic_sum(values: Column) -> Column:
    """Sum doubles as decimals so the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _allocate_sample_sizes(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies (`certain`) and `sample_size`.

    A source's strata are processed in descending order of document size. Rounding errors and any shortfall from
    an exhausted stratum carry over to the strata of shorter documents.
    """
    sorted_strata = sort_array(
        collect_list(struct("band", "rows", "words", "measures", "measured_words")),
        asc=False,
    )
    by_source = strata.groupBy("group").agg(sorted_strata.alias("strata"))
    sources = by_source.join(targets.withColumn("group", struct("source")), "group")
    base_copies = zeroifnull(floor(try_divide("target", "source_size")))

    def make_state(words: Column, weighted_words: Column, sizes: Column) -> Column:
        return struct(
            words.alias("words"),
            weighted_words.alias("measured_words"),
            sizes.alias("sizes"),
        )

    def allocate(acc: Column, stratum: Column) -> Column:
        weighted_words = greatest(acc["measured_words"], stratum["measured_words"])
        expected = try_divide(acc["words"] * stratum["measures"], weighted_words)
        rounded = least(F.round(greatest(expected, lit(0.0))), stratum["rows"]).cast(
            "long"
        )
        count = when(stratum["words"] > 0, rounded).otherwise(0)
        words_left = acc["words"] - count * (stratum["words"] / stratum["rows"])
        return make_state(
            words_left,
            weighted_words - stratum["measured_words"],
            array_append(acc["sizes"], count),
        )

    weighted_total = aggregate(
        "strata.measured_words", lit(0.0), lambda acc, x: acc + x
    )
    initial = make_state(
        col("target") - base_copies * col("source_size"),
        weighted_total,
        array().cast("array<long>"),
    )
    allocated = sources.withColumns(
        {
            "certain": base_copies,
            "sample_size": aggregate("strata", initial, allocate)["sizes"],
        }
    )
    exploded_strata = inline(arrays_zip("strata", "sample_size"))
    per_stratum = allocated.select(
        "group", "source_size", "target", "certain", exploded_strata
    )
    return per_stratum.select(
        "*", "strata.band", "strata.rows", "strata.measures"
    ).drop("strata")


def _pareto_order(seed: int) -> Column:
    """Build the sort key within a stratum: random odds over inclusion odds, with ties broken by `key` and `repeat`."""
    inclusion = least(
        zeroifnull(try_divide(col("sample_size") * col("measure"), "measures")),
        lit(1.0),
    )
    draw = uniform(lit(seed), col("key"), col("repeat"))
    odds_ratio = coalesce(
        try_divide(draw * (1 - inclusion), (1 - draw) * inclusion), lit(float("inf"))
    )
    return struct(odds_ratio.alias("odds_ratio"), "key", "repeat")


def _compute_cutoffs(documents: DataFrame, seed: int) -> DataFrame:
    """Return the `cutoff` of each partially sampled stratum: the `_pareto_order` of its last selected row.

    The ranking variable is bucketed into bins of about sqrt(n) rows for a stratum of n rows. The bins are counted,
    and only the bin containing the cutoff is sorted.
    """
    partially_sampled = documents.filter(col("sample_size").between(1, col("rows") - 1))
    # Bin by the random value that would give a typical document the same ratio, which is approximately uniform.
    typical_odds = try_divide("sample_size", col("rows") - col("sample_size"))
    quantile = 1 - 1 / (1 + col("order.odds_ratio") * typical_odds)
    with_order = partially_sampled.withColumn("order", _pareto_order(seed))
    binned = with_order.select(
        *STRATUM,
        "sample_size",
        "order",
        floor(quantile * ceil(sqrt("rows"))).alias("bin")
    )

    preceding_bins = (
        Window.partitionBy(*STRATUM)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_needed = col("sample_size") - zeroifnull(F.sum("count").over(preceding_bins))
    bins = (
        binned.groupBy(*STRATUM, "sample_size", "bin")
        .count()
        .withColumn("wanted", rows_needed)
    )
    cutoff_bins = bins.filter(col("wanted").between(1, col("count"))).select(
        *STRATUM, "bin", "wanted"
    )
    candidates = lookup_join(
        binned, materialize_parquet(cutoff_bins, "last-bins"), [*STRATUM, "bin"]
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy(*STRATUM).orderBy("order"))
    )
    return ranked.filter(col("rank") == col("wanted")).select(
        *STRATUM, col("order").alias("cutoff")
    )
