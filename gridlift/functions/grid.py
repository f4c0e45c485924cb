"""Column expressions for positions on the page grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side lengths of the nested squares, anchored at the top-left corner, that define zones 1, 2 and 3.
ZONE_BOUNDS = (4, 8, 12)


def grid_zone(
    row: str = "grid_row", col: str = "grid_col", bounds: Sequence[int] = ZONE_BOUNDS
) -> Column:
    """Return the innermost zone containing a cell, or ``len(bounds) + 1`` for out-of-bounds or null coordinates."""
    zone = F.lit(len(bounds) + 1)
    for zone_id, bound in reversed(list(enumerate(bounds, start=1))):
        zone = F.when((F.col(row) <= bound) & (F.col(col) <= bound), zone_id).otherwise(
            zone
        )
    return zone


def position_product(row: str = "grid_row", col: str = "grid_col") -> Column:
    """Return row times column, which increases as a tile moves away from the top-left corner."""
    return F.col(row).cast("bigint") * F.col(col)
