"""Solver for the transportation problem: an assignment problem with row supplies and column demands."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_PAIRS_PER_STEP = 1 << 20


def solve_optimal_transport(
    get_profits: Callable[[np.ndarray], np.ndarray],
    supply: np.ndarray,
    demand: np.ndarray,
) -> list[dict[int, int]]:
    """Maximise total profit using shortest augmenting paths, and return each column's flow as ``{row: units}``.

    ``get_profits`` returns the requested rows of the unit profit matrix, so the full matrix need not fit in memory.
    ``supply`` and ``demand`` must have the same total.
    """
    n_cols, capacity = len(demand), demand.copy()
    flows = [{} for _ in range(n_cols)]
    prices = np.zeros(n_cols)
    batch_size = max(1, _PAIRS_PER_STEP // n_cols)

    def find_shortest_path(source: int) -> list[tuple[int, int, int]]:
        """Return (row, new column, old column) steps from a column with spare capacity back to ``source``."""
        distances, prev_row, prev_col = (
            prices - get_profits(np.array([source]))[0],
            np.full(n_cols, source),
            {source: -1},
        )
        frontier = distances.copy()
        visited = np.zeros(n_cols, bool)
        while True:
            nearest = np.flatnonzero(frontier == frontier.min())
            if capacity[column := nearest[capacity[nearest].argmax()]]:
                break
            visited[nearest], frontier[nearest] = True, np.inf
            discovered = {
                row: col
                for col in nearest.tolist()
                for row in flows[col]
                if row not in prev_col
            }
            prev_col |= discovered
            pairs = np.array(list(discovered.items()))
            for offset in range(0, len(discovered), batch_size):
                rows, columns = pairs[offset : offset + batch_size].T
                path_costs = prices - get_profits(rows)
                path_costs += (
                    distances[column] - path_costs[np.arange(len(rows)), columns]
                )[:, None]
                min_costs = path_costs.min(axis=0)
                improved = np.flatnonzero((min_costs < distances) & ~visited)
                distances[improved] = frontier[improved] = min_costs[improved]
                prev_row[improved] = rows[path_costs[:, improved].argmin(axis=0)]
        prices[visited] += distances[column] - distances[visited]
        path = []
        while column >= 0:
            row = int(prev_row[column])
            path.append((row, column, prev_col[row]))
            column = prev_col[row]
        return path

    for source, remaining in enumerate(supply.tolist()):
        while remaining:
            path = find_shortest_path(source)
            sink = path[0][1]
            bottleneck = min(
                remaining,
                int(capacity[sink]),
                *(flows[old_col][row] for row, _, old_col in path[:-1]),
            )
            remaining, capacity[sink] = (
                remaining - bottleneck,
                capacity[sink] - bottleneck,
            )
            for row, new_col, old_col in path:
                flows[new_col][row] = flows[new_col].get(row, 0) + bottleneck
                if old_col >= 0 and (
                    remaining_flow := flows[old_col].pop(row) - bottleneck
                ):
                    flows[old_col][row] = remaining_flow
    return flows
