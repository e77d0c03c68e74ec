"""Token ids stored in raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store is a directory with this layout:

    shards/*.ids    little-endian token ids of whole documents, contiguous and in ascending `doc_id` order
    index/*.mph     one file per index partition: a `PerfectHash` followed by one `SLOT` per key
    keys/           a Parquet table of the keys, since a perfect hash cannot enumerate them
    store.json      manifest of the id width and committed files; written last, so a store without it is incomplete

A key is (`doc_id`, `repeat`), where `repeat` is the 0-based index among rows with the same `doc_id`.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from peerlift.functions.columns import nested_literal
from peerlift.llm.batches import (
    bounded_slices,
    byte_lengths,
    unflatten_bytes,
    list_lengths,
    lengths_to_offsets,
    broadcast_model,
    iter_sorted_groups,
)
from peerlift.llm.byte_bpe import ByteBpe, CachingEncoder
from peerlift.llm.perfect_hash import PerfectHash
from peerlift.llm.storage import (
    attempt_file_name,
    create_file,
    open_file,
    materialize_parquet,
    materialize_parquet_at,
)
from peerlift.operators.joins import lookup_join
from peerlift.sources.records import exists, read_json_record, write_json_record

# Offsets and lengths are measured in tokens. The fingerprint rejects unknown keys that hash to the slot.
SLOT = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4"), ("offset", "<i8")]
)

SPARK_HASH_SEED = 42
TEXT_BYTES_PER_BATCH = 8 << 20
IDS_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. `shard_starts` holds the global token offset of each of the `shards`."""

    folder: str
    id_bytes: int
    shards: list[str]
    shard_starts: list[int]
    index_parts: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        manifest = read_json_record(spark, f"{folder}/store.json")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished token store")
        return cls(**manifest | {"folder": folder})

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `repeat` of every document."""
        return spark.read.parquet(f"{self.folder}/keys").select("doc_id", "repeat")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each (`doc_id`, `repeat`) key in the index and read its token ids. Unknown keys are dropped.

        Adds `start` (the document's global token offset), `n_tokens` and `payload` (little-endian 32-bit ids).
        """
        hashed_keys = _with_hashes(
            keys.select("doc_id", col("repeat").cast("long")), len(self.index_parts)
        )
        key_schema = hashed_keys.select("doc_id", "repeat").schema.toDDL()
        by_partition = hashed_keys.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        locations = by_partition.mapInArrow(
            self._locate, f"{key_schema}, shard int, offset long, n_tokens long"
        )
        by_shard = locations.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return by_shard.mapInArrow(
            self._read, f"{key_schema}, start long, n_tokens long, payload binary"
        )

    def get(self, doc_id: int | str | None, repeat: int = 0) -> np.ndarray | None:
        """Return one document's token ids, or None if not found. Needs no Spark, and cost is independent of store size."""
        key = f"{repeat}" if doc_id is None else f"{repeat}:{doc_id}"
        digests = [
            xxhash.xxh64_intdigest(f"{prefix}{key}".encode(), SPARK_HASH_SEED)
            for prefix in "hf"
        ]
        hashes = np.array([digests], np.uint64)
        _, slots = self._slots(
            int(hashes.view(np.int64)[0, 0]) % len(self.index_parts), hashes
        )
        if not len(slots):
            return None
        return self._ids(slots["shard"][0], slots["offset"], slots["n_tokens"])

    def _slots(
        self, partition: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up `hashes` in one index partition, returning the matching row indices and their slots."""
        empty_result = np.empty(0, int), np.empty(0, SLOT)
        if self.index_parts[partition] is None:
            return empty_result
        with open_file(f"{self.folder}/index/{self.index_parts[partition]}") as file:
            slot_indices = PerfectHash.read(file).slots(hashes)
            row_indices = np.flatnonzero(slot_indices >= 0)
            if not len(row_indices):
                return empty_result
            first = int(slot_indices[row_indices].min())
            last = int(slot_indices.max())
            slot_bytes = file.read_at(
                (last - first + 1) * SLOT.itemsize, file.tell() + first * SLOT.itemsize
            )
        slots = np.frombuffer(slot_bytes, SLOT)[slot_indices[row_indices] - first]
        is_match = slots["fingerprint"] == hashes.view(np.int64)[row_indices, 1]
        return row_indices[is_match], slots[is_match]

    def _ids(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read and concatenate the given token ranges of a shard. Adjacent ranges are coalesced into one read."""
        ends = offsets + lengths
        has_gap = offsets[1:] != ends[:-1]
        read_ranges = zip(
            offsets[np.r_[True, has_gap]].tolist(), ends[np.r_[has_gap, True]].tolist()
        )
        with open_file(f"{self.folder}/shards/{self.shards[shard]}") as file:
            data = b"".join(
                file.read_at((end - start) * self.id_bytes, start * self.id_bytes)
                for start, end in read_ranges
            )
        if len(data) != lengths.sum() * self.id_bytes:
            raise OSError(f"Shard {self.shards[shard]} is shorter than its index says")
        return np.frombuffer(data, f"<u{self.id_bytes}").astype("<u4")

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in (
            group
            for batch in batches
            for group in iter_sorted_groups([batch], ["part"])
        ):
            row_indices, slots = self._slots(
                keys["part"][0].as_py(), _hash_matrix(keys)
            )
            locations = {
                "shard": slots["shard"],
                "offset": slots["offset"],
                "n_tokens": slots["n_tokens"].astype(int),
            }
            yield pa.record_batch(
                {
                    "doc_id": keys["doc_id"].take(row_indices),
                    "repeat": keys["repeat"].take(row_indices),
                    **locations,
                }
            )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (
            group
            for batch in batches
            for group in iter_sorted_groups([batch], ["shard"])
        ):
            shard = group["shard"][0].as_py()
            for row_slice in bounded_slices(
                group["n_tokens"].to_numpy(), IDS_PER_BATCH
            ):
                offsets = group["offset"][row_slice].to_numpy()
                lengths = group["n_tokens"][row_slice].to_numpy()
                payloads = unflatten_bytes(
                    self._ids(shard, offsets, lengths), 4 * lengths_to_offsets(lengths)
                )
                token_columns = {
                    "start": self.shard_starts[shard] + offsets,
                    "n_tokens": lengths,
                    "payload": payloads,
                }
                yield pa.record_batch(
                    {
                        "doc_id": group["doc_id"][row_slice],
                        "repeat": group["repeat"][row_slice],
                        **token_columns,
                    }
                )


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_shard: int = 1 << 28,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize the full `text` of each row, append `end_id`, and write a new store to `folder`.

    A null or empty text is stored as just `end_id`. Null document ids sort last. Rows with the same `doc_id` are all
    stored, ordered by a hash of their text. Other columns are ignored, and empty input gives an empty store.

    Args:
        folder: An absolute path or URI accessible to both Spark and Arrow on every executor.
        ids_per_shard: Approximate token count at which a task starts a new shard. Documents are never split.
        keys_per_part: Average number of keys per index partition. This bounds the cost of a lookup.
    """
    spark = documents.sparkSession
    bpe = ByteBpe(tokenizer_path)
    if exists(spark, f"{folder}/keys"):
        raise FileExistsError(f"{folder} already holds a token store")
    if not 0 <= end_id < 1 << 31:
        raise ValueError("The end id must be a non-negative 32-bit integer")
    id_bytes = 2 if max(len(bpe.pieces) - 1, end_id) < 1 << 16 else 4

    # The two tie-breakers let the range partitioner split a hot doc_id across partitions, even for identical rows.
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    tie_breakers = xxhash64("text").alias("content"), spark_partition_id().alias(
        "origin"
    )
    rows = documents.select("doc_id", "text", *tie_breakers)
    sorted_rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_shards,
        folder,
        broadcast_model(spark, CachingEncoder(bpe)),
        end_id,
        id_bytes,
        ids_per_shard,
    )
    location_schema = f"{rows.select('doc_id').schema.toDDL()}, file string, row long, offset long, n_tokens long"
    locations = materialize_parquet(
        sorted_rows.mapInArrow(write_partition, location_schema), "token-places"
    )

    shard_stats = sorted(
        locations.groupBy("file")
        .agg(count("*").alias("rows"), F.sum("n_tokens").alias("ids"))
        .collect()
    )
    shard_files = [shard["file"] for shard in shard_stats]
    *shard_row_offsets, num_rows = accumulate(
        (shard["rows"] for shard in shard_stats), initial=0
    )
    *shard_starts, _ = accumulate((shard["ids"] for shard in shard_stats), initial=0)
    keys = materialize_parquet_at(
        _with_keys(locations, shard_files, shard_row_offsets), f"{folder}/keys"
    )

    num_partitions = max(1, math.ceil(num_rows / keys_per_part))
    partitioned_keys = (
        _with_hashes(keys, num_partitions)
        .repartition(num_partitions, "part")
        .sortWithinPartitions("part")
    )
    index_files = dict(
        partitioned_keys.mapInArrow(
            partial(_write_index, folder), "part long, file string"
        ).collect()
    )
    store = TokenStore(
        folder,
        id_bytes,
        shard_files,
        shard_starts,
        [index_files.get(partition) for partition in range(num_partitions)],
    )
    write_json_record(spark, f"{folder}/store.json", asdict(store))
    return store


def _write_shards(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    id_bytes: int,
    ids_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize the task's documents, write them to shards, and yield the location of each document."""

    def iter_encoded_chunks() -> Iterator[tuple[int, pa.Array, pa.ListArray]]:
        total_tokens = 0
        for batch in batches:
            for row_slice in bounded_slices(
                byte_lengths(batch["text"]) + 1,
                min(TEXT_BYTES_PER_BATCH, ids_per_shard),
            ):
                encoded = encoder.value.encode(batch["text"][row_slice])
                yield total_tokens // ids_per_shard, batch["doc_id"][row_slice], encoded
                total_tokens += len(encoded.values) + len(encoded)

    for file_index, shard_chunks in groupby(
        iter_encoded_chunks(), key=lambda chunk: chunk[0]
    ):
        file_name = attempt_file_name(file_index, ".ids")
        row_offset = 0
        token_offset = 0
        with create_file(f"{folder}/shards/{file_name}") as file:
            for _, doc_ids, encoded in shard_chunks:
                token_ids = np.insert(
                    encoded.values.to_numpy().astype(f"<u{id_bytes}"),
                    encoded.offsets[1:],
                    end_id,
                )
                file.write(token_ids)
                lengths = list_lengths(encoded).astype(np.int64) + 1
                locations = {
                    "row": row_offset + np.arange(len(lengths)),
                    "offset": token_offset + lengths_to_offsets(lengths)[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "file": [file_name] * len(lengths),
                        **locations,
                        "n_tokens": lengths,
                    }
                )
                row_offset, token_offset = row_offset + len(
                    lengths
                ), token_offset + len(token_ids)


def _with_keys(
    locations: DataFrame, shard_files: list[str], shard_row_offsets: list[int]
) -> DataFrame:
    """Assign each row its `shard` number and `repeat` index.

    Rows with the same `doc_id` are already adjacent, so they never need to be sorted in a single task.
    """
    shard_lookup = pa.table(
        {
            "file": pa.array(shard_files, pa.string()),
            "shard": np.arange(len(shard_files), dtype=np.int32),
        }
    )
    with_shard = lookup_join(
        locations,
        locations.sparkSession.createDataFrame(shard_lookup),
        ["file"],
        lookup_size=len(shard_files),
    )
    global_row_index = nested_literal(shard_row_offsets, "array<bigint>")[
        col("shard")
    ] + col("row")
    indexed_rows = with_shard.withColumns(
        {"place": global_row_index, "id": struct("doc_id")}
    )
    id_stats = indexed_rows.groupBy("id").agg(
        F.min("place").alias("first_place"), count("*").alias("rows")
    )
    with_id_stats = lookup_join(
        indexed_rows, id_stats.filter(col("rows") > 1), ["id"], "left"
    )
    repeat = zeroifnull(col("place") - col("first_place"))
    return with_id_stats.select(
        "doc_id", repeat.alias("repeat"), "shard", "offset", "n_tokens"
    )


def _with_hashes(keys: DataFrame, num_partitions: int) -> DataFrame:
    def hash_key(prefix: str) -> Column:
        return xxhash64(concat(lit(prefix), concat_ws(":", "repeat", "doc_id")))

    return keys.withColumns(
        {
            "hash": hash_key("h"),
            "fingerprint": hash_key("f"),
            "part": pmod(hash_key("h"), num_partitions),
        }
    )


def _hash_matrix(keys: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [keys["hash"].to_numpy(), keys["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _write_index(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_index, keys in enumerate(iter_sorted_groups(batches, ["part"])):
        hashes = _hash_matrix(keys)
        file_name = attempt_file_name(file_index, ".mph")
        perfect_hash = PerfectHash.build(hashes)
        slots = np.empty(len(keys), SLOT)
        slots[perfect_hash.slots(hashes)] = np.rec.fromarrays(
            [keys[field].to_numpy() for field in SLOT.names], SLOT
        )
        with create_file(f"{folder}/index/{file_name}") as file:
            perfect_hash.write(file)
            file.write(slots.tobytes())
        yield pa.record_batch({"part": keys["part"][:1], "file": [file_name]})
