from itertools import permutations

import numpy as np
import pytest

from peerlift.functions.assignment import solve_linear_assignment
from peerlift.operators.segments import align_segment_labels
from peerlift.schemas import SEGMENT_LABELS
from tests.support import make_df


@pytest.mark.parametrize("size", range(1, 7))
def test_linear_assignment_minimizes_total_cost(size):
    for costs in np.random.default_rng(size).integers(-5, 5, (20, size, size)):
        columns, rows = solve_linear_assignment(costs), range(size)
        assert sorted(columns) == list(rows)
        assert costs[rows, columns].sum() == min(
            costs[rows, candidate].sum() for candidate in permutations(rows)
        )


def test_alignment_restores_previous_labels_for_thirty_segments(spark):
    previous_df = make_df(
        spark,
        [(customer_id, customer_id % 30) for customer_id in range(90)],
        SEGMENT_LABELS,
    )
    current_df = make_df(
        spark,
        [(customer_id, max(customer_id, 1) * 7 % 30) for customer_id in range(90)],
        SEGMENT_LABELS,
    )
    assert [
        row.customer_request_id
        for row in align_segment_labels(current_df, previous_df, 30).collect()
        if row.moved
    ] == [0]
