"""BPE encoding via a distinct-word lookup table, and decoding via a token piece lookup table.

A corpus has far fewer distinct words than total words, so each is encoded once. The texts are never shuffled:
each input partition looks up the token ids of its own distinct words. A word therefore has at most one row
per partition in any shuffle, regardless of its frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    make_valid_utf8,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from peerlift.llm.batches import (
    bounded_slices,
    unflatten_bytes,
    flatten_bytes,
    limit_batch_bytes,
    list_lengths,
    lengths_to_offsets,
    prefetch_on_stall,
    concat_list_groups,
    broadcast_model,
)
from peerlift.llm.byte_bpe import ByteBpe
from peerlift.llm.columns import find_matches, text_or_empty
from peerlift.llm.storage import iter_parquet_tables
from peerlift.session import new_checkpoint_path

# Matches leading whitespace plus the text up to the next whitespace, or up to punctuation that follows letters.
# The tokenizer also splits at these boundaries in every Unicode version, and applies any finer splits itself.
WORD_WITH_SPACE = r"(?U)\s*+(?:\p{P}*+\p{L}++(?![^\s\p{P}])|\S++)|\s++"

ID_LIST = pa.list_(pa.int32())
WORDS_AT_ONCE = 500_000


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, matching the `tokenizers` output for its full `text`.

    No special tokens are added. Null or empty text yields no tokens. Rows with a null or duplicate `doc_id` are
    encoded normally, other columns are ignored, and empty input returns an empty result.
    """
    return _encode(documents, tokenizer_path, with_decoded=False)


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    return _encode(documents, tokenizer_path, with_decoded=True).withColumn(
        "text", _as_text(col("text"))
    )


def _encode(documents: DataFrame, tokenizer_path: str, with_decoded: bool) -> DataFrame:
    """Return `doc_id` and `ids` for each row, plus the decoded bytes as `text` if `with_decoded` is set."""
    spark = documents.sparkSession
    limit_batch_bytes(spark)
    bpe = broadcast_model(spark, ByteBpe(tokenizer_path))
    doc_words = documents.select(
        "doc_id",
        spark_partition_id().alias("block"),
        find_matches(text_or_empty(), WORD_WITH_SPACE).alias("words"),
    )
    lookup_path = new_checkpoint_path(spark, "word-ids")
    _lookup_ids_by_block(doc_words, bpe).write.partitionBy("block").parquet(
        lookup_path, compression="zstd"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None
        pieces = _build_piece_table(bpe.value)
        for batch in filter(len, prefetch_on_stall(batches)):
            if lookup is None:
                lookup = _read_block(
                    f"{lookup_path}/block={batch['block'][0]}", bpe.value
                )
            for encoded in _join_by_position(batch, lookup, bpe.value):
                yield (
                    encoded.append_column("text", _join_pieces(encoded["ids"], pieces))
                    if with_decoded
                    else encoded
                )

    schema = StructType([doc_words.schema["doc_id"]]).add(
        "ids", ArrayType(IntegerType())
    )
    return doc_words.mapInArrow(
        encode_partition, schema.add("text", BinaryType()) if with_decoded else schema
    )


def _lookup_ids_by_block(doc_words: DataFrame, bpe: Broadcast) -> DataFrame:
    """Join each block's distinct words to the global word table. Only `block` and `ids` need to be shuffled back."""

    @arrow_udf("array<int>")
    def encode_word(words: pa.Array) -> pa.Array:
        return bpe.value.encode_words(words)

    def deduplicate_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words, block = pa.array([], pa.string()), None
        for batch in filter(len, batches):
            words = pc.unique(
                pa.chunked_array([words, batch["words"].flatten().cast(pa.string())])
            )
            block = batch["block"][0]
            pa.default_memory_pool().release_unused()
        if len(words):
            yield pa.record_batch(
                {"block": pa.repeat(block, len(words)), "word": words}
            )

    block_words = (
        doc_words.drop("doc_id")
        .mapInArrow(deduplicate_words, "block int, word string")
        .repartition("word")
    )
    # Counting the blocks makes both sides of the join read the same columns, so Spark reuses one shuffle.
    words = (
        block_words.groupBy("word")
        .agg(count("block").alias("blocks"))
        .filter(col("blocks") > 0)
    )
    word_table = words.select("word", encode_word("word").alias("ids"))
    return (
        block_words.join(word_table.hint("merge"), "word")
        .select("block", "ids")
        .repartition("block")
    )


def _read_block(uri: str, bpe: ByteBpe) -> pa.RecordBatch:
    """Read one block's `ids` and reconstruct each `word` from them. A block without words has no directory."""
    tables = iter_parquet_tables(uri, may_be_missing=True)
    chunks = [chunk for table in tables for chunk in table["ids"].cast(ID_LIST).chunks]
    ids = pa.chunked_array(chunks, ID_LIST).combine_chunks()
    words = _concatenate(bpe.pieces.take(ids.flatten()), list_lengths(ids))
    return pa.record_batch({"word": words.view(pa.string()), "ids": ids})


def _join_by_position(
    batch: pa.RecordBatch, lookup: pa.RecordBatch, bpe: ByteBpe
) -> Iterator[pa.RecordBatch]:
    """Replace each word with its token ids, preserving order.

    Words are missing from `lookup` only if the input partitioning is nondeterministic. These are encoded on the fly.
    """
    words = batch["words"].flatten().cast(pa.string())
    ids = lookup["ids"]
    indices = pc.index_in(words, lookup["word"])
    if indices.null_count:
        missing_words = pc.unique(words.filter(indices.is_null()))
        indices = pc.index_in(words, pa.concat_arrays([lookup["word"], missing_words]))
        ids = pa.concat_arrays([ids, bpe.encode_words(missing_words)])
    # Arrow would otherwise retain the memory used by the join's hash table.
    pa.default_memory_pool().release_unused()
    counts = list_lengths(batch["words"])
    offsets = lengths_to_offsets(counts)
    for chunk in bounded_slices(counts, WORDS_AT_ONCE):
        token_ids = ids.take(indices[offsets[chunk.start] : offsets[chunk.stop]])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"][chunk],
                "ids": concat_list_groups(token_ids, lengths_to_offsets(counts[chunk])),
            }
        )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into the `text` column, including special tokens. All other columns are preserved.

    Null and empty lists decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. The piece table is only as large as the vocabulary. It is broadcast and joined to the ids
    within their Arrow arrays, which avoids exploding tokens into rows and sorting them back into order.
    """
    limit_batch_bytes(encoded.sparkSession)
    pieces = broadcast_model(
        encoded.sparkSession, _build_piece_table(ByteBpe(tokenizer_path))
    )

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in prefetch_on_stall(batches):
            yield _join_pieces(ids, pieces.value)

    return encoded.withColumn(
        "text", _as_text(decode_ids(col("ids").cast("array<int>")))
    )


def _build_piece_table(bpe: ByteBpe) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": np.arange(len(bpe.pieces), dtype=np.int32), "piece": bpe.pieces}
    )


def _join_pieces(ids: pa.Array, pieces: pa.RecordBatch) -> pa.Array:
    """Look up each list of `ids` in the `pieces` table and concatenate the resulting bytes."""
    indices = pc.index_in(ids.flatten(), pieces["id"])
    return _concatenate(pieces["piece"].take(indices), list_lengths(ids))


def _as_text(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


def _concatenate(pieces: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive `pieces` into one value per group, as given by `group_sizes`."""
    data, offsets = flatten_bytes(pieces)
    return unflatten_bytes(data, offsets[lengths_to_offsets(group_sizes)])
