"""Most tests rely on assert_same_rows, so it must detect every kind of mismatch."""

import pytest

from tests.support import assert_same_rows

ROWS = [(1, 0.5), (1, 0.5), (None, 0.0)]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows([(None, 1e-15), (1, 0.5 + 1e-15), (1, 0.5)], ROWS)


@pytest.mark.parametrize(
    "other",
    [
        ROWS[:2],
        [(1, 0.5), (None, 0.0), (None, 0.0)],
        [(1, 0.5), (1, 0.500001), (None, 0.0)],
        [(1, 0.5), (1, 0.5), (0, 0.0)],
        [(1, 0.5), (1, 0.5), (None, None)],
        [(1,), (1,), (None,)],
    ],
)
def test_detects_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows(other, ROWS)
