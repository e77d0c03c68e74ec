import threading

import pytest

from peerlift.llm.batches import prefetch_on_stall


@pytest.mark.parametrize(("patience", "reads_early"), [(0.01, True), (60, False)])
def test_prefetches_only_after_stall_and_preserves_order_and_errors(
    patience, reads_early
):
    second_batch_read = threading.Event()

    def generate_batches():
        yield 1
        second_batch_read.set()
        yield 2
        raise OSError("made up for the test")

    batches = prefetch_on_stall(generate_batches(), patience)
    assert next(batches) == 1
    assert second_batch_read.wait(10 if reads_early else 0.2) == reads_early
    assert next(batches) == 2
    with pytest.raises(OSError):
        next(batches)
