"""Column expressions that find and mask text spans. Offsets are zero-based code points, and ends are exclusive.

Runtime is close to linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    floor,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from peerlift.llm.columns import find_matches, evaluate_once

CONTEXT_CHARS = 64
CHUNK_CHARS = 1024


@dataclass(frozen=True)
class EntityType:
    """A PII type, defined by a regex `pattern` and a `valid` check. The cheaper regex `hint` prefilters texts."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(reverse(find_matches(value, "[0-9]")), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


# Possessive quantifiers and lookbehinds prevent quadratic time and deep recursion on long runs; matches are unchanged.
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    EntityType(
        "ip",
        r"\.[0-9]++\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
    ),
    EntityType(
        "card", "[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    EntityType(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

# Candidate identifiers: grouped digits, or a token containing a digit, an at sign or an underscore.
IDENTIFIER = EntityType(
    "identifier",
    "[0-9@_]",
    r"(?<![\p{L}\p{N}._@/+-])"
    r"(?:[(+]?[0-9](?:(?:\) ?| \(|[ .-])?[0-9])++|(?=[\p{L}./+-]*+[0-9@_])@?[\p{L}\p{N}])"
    r"[\p{L}\p{N}]*+(?:[._@/+-]++[\p{L}\p{N}]++)*+",
    lambda value: length(value) >= 5,
)


def find_spans(text: Column, entity_type: EntityType) -> Column:
    """Find the leftmost, non-overlapping matches in a non-null text and return the valid ones as spans.

    Each has a `kind`, `start`, `end` and `value`, and the context `before` and `after` it, up to the adjacent match.
    """

    def build_valid_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            return struct(
                lit(entity_type.name).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        spans = transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_span
        )
        return F.filter(spans, lambda span: entity_type.valid(span["value"]))

    split_text = struct(
        find_matches(text, entity_type.pattern).alias("values"),
        split(text, entity_type.pattern).alias("gaps"),
    )
    return when(
        text.rlike(entity_type.hint), evaluate_once(split_text, build_valid_spans)
    ).otherwise(F.array())


def drop_overlapping_spans(spans: Column, others: Column) -> Column:
    """Drop the `spans` that overlap any of `others`. Both are `find_spans` arrays; `spans` must be of one kind."""

    def to_events(span_array: Column, boundary: str, is_other: bool) -> Column:
        flag = lit(is_other).alias("is_other")
        return transform(
            span_array,
            lambda span: struct(span[boundary].alias("at"), flag, span.alias("span")),
        )

    def sweep(events: Column) -> Column:
        # A span sorts after exactly those `others` that start before its end. Keep it if none ends after its start.
        ends = transform(
            events,
            lambda event: when(event["is_other"], event["span"]["end"]).otherwise(0),
        )
        return evaluate_once(
            prefix_scan(ends, greatest),
            lambda max_ends: F.filter(
                events,
                lambda event, i: ~event["is_other"]
                & (max_ends[i] <= event["span"]["start"]),
            ),
        )["span"]

    def drop_overlaps(span_array: Column) -> Column:
        events = sort_array(
            concat(
                to_events(span_array, "end", False), to_events(others, "start", True)
            )
        )
        return when(
            least(size(span_array), size(others)) > 0, evaluate_once(events, sweep)
        ).otherwise(span_array)

    return evaluate_once(spans, drop_overlaps)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, e.g. `<EMAIL>`. Overlapping spans merge into one mask, named after the first."""

    def apply_masks(parts: Column) -> Column:
        sorted_spans = parts["ordered"]
        chunks = parts["chunks"]

        def slice_text(start: Column, end: Column) -> Column:
            # Substring cost is linear in the offset, so concatenate only the chunks that overlap the range.
            first = (start / CHUNK_CHARS).cast("int")
            last = (end / CHUNK_CHARS).cast("int")
            chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substring(chunk_text, start % CHUNK_CHARS + 1, end - start)

        def rebuild_text(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = zeroifnull(get(max_ends, i - 1))
                mask = concat(lit("<"), upper(span["kind"]), lit(">"))
                return when(
                    span["start"] >= prev_end,
                    concat(slice_text(prev_end, span["start"]), mask),
                )

            suffix = slice_text(array_max(max_ends), length(text))
            return concat(
                array_join(transform(sorted_spans, build_segment), ""), suffix
            )

        return evaluate_once(prefix_scan(sorted_spans["end"], greatest), rebuild_text)

    def mask_text(span_array: Column) -> Column:
        sortable = transform(
            span_array,
            lambda span: struct(
                *[span[name].alias(name) for name in ("start", "end", "kind")]
            ),
        )
        chunks = find_matches(text, f"(?s).{{1,{CHUNK_CHARS}}}+")
        parts = struct(sort_array(sortable).alias("ordered"), chunks.alias("chunks"))
        return when(size(span_array) > 0, evaluate_once(parts, apply_masks)).otherwise(
            text
        )

    return evaluate_once(spans, mask_text)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return evaluate_once(values.cast("array<int>"), scan)
