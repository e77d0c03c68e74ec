"""Helpers for processing Arrow batches and NumPy arrays inside Spark tasks."""

import pickle
import queue
import threading
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
STALL_SECONDS = 5.0


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size for sending full documents to Python, unless the session already sets one."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def prefetch_on_stall(
    batches: Iterable, timeout_seconds: float = STALL_SECONDS
) -> Iterator:
    """Yield a task's input batches, prefetching one whenever none is requested within `timeout_seconds`.

    A task with large input and output can fill its socket buffers in both directions. On some kernels the
    connection then blocks until more input is read.
    """
    source = iter(batches)
    batch_queue = queue.SimpleQueue()
    read_requests = threading.Semaphore(0)

    def read_batches() -> None:
        try:
            while True:
                read_requests.acquire(timeout=timeout_seconds)
                batch_queue.put(next(source))
        except Exception as exc:
            batch_queue.put(exc)

    threading.Thread(target=read_batches, daemon=True).start()
    while True:
        if batch_queue.empty():
            read_requests.release()
        item = batch_queue.get()
        if isinstance(item, StopIteration):
            return
        if isinstance(item, Exception):
            raise item
        yield item


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    binary_array = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with `data`. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by `group_offsets`."""
    offsets = lengths_to_offsets(list_lengths(lists))[group_offsets]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), lists.flatten())


def padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, num_dims: int, dtype: type
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to `num_dims` columns."""
    matrix = np.zeros((len(vectors), num_dims), dtype)
    matrix[np.arange(num_dims) < list_lengths(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of rows with equal integer `keys` in a sorted partition.

    Unlike with `applyInArrow`, many small groups are sent to Python in one batch. The caller must bound group size.
    """
    pending, pending_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if pending and key != pending_key:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = key
    if pending:
        yield _concat_batches(pending)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about `target_rows` rows."""
    pending, pending_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_rows += len(batch)
        if pending_rows >= target_rows:
            yield _concat_batches(pending)
            pending, pending_rows = [], 0
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
