"""Linear assignment solver for cost matrices with one row and one column per segment."""

import numpy as np


def solve_linear_assignment(costs: np.ndarray) -> list[int]:
    """Assign a distinct column to each row of a square matrix, minimizing the total cost.

    Uses the Hungarian algorithm, in O(n^3) time: rows are added one at a time along a shortest augmenting path.
    """
    size = len(costs)
    row_potentials = np.zeros(size)
    column_potentials = np.zeros(size + 1)
    # An extra dummy column holds the row being added.
    assigned_rows = np.full(size + 1, -1)
    for new_row in range(size):
        column, assigned_rows[size] = size, new_row
        slack = np.full(size, np.inf)
        predecessors = np.zeros(size, int)
        visited = np.zeros(size + 1, bool)
        while (row := assigned_rows[column]) >= 0:
            visited[column] = True
            reduced_costs = costs[row] - row_potentials[row] - column_potentials[:size]
            improves = ~visited[:size] & (reduced_costs < slack)
            slack[improves], predecessors[improves] = reduced_costs[improves], column
            column = int(np.where(visited[:size], np.inf, slack).argmin())
            delta = slack[column]
            row_potentials[assigned_rows[visited]] += delta
            column_potentials[visited] -= delta
            slack -= delta
        while column != size:
            assigned_rows[column] = assigned_rows[predecessors[column]]
            column = predecessors[column]
    return np.argsort(assigned_rows[:size]).tolist()
