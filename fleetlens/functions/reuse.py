"""Small tables that a plan uses many times or joins with a large history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table with at most this many (narrow) rows is sent to every task.
BROADCAST_ROWS = 200_000


def computed_once(df: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` checkpointed, so that later uses don't compute it again.

    Its rows are then counted. If they are few, joins broadcast it, which
    leaves the history on the other side where it is; otherwise both sides
    are shuffled as usual.
    """
    kept = df.checkpoint(eager=True)
    return F.broadcast(kept) if kept.count() <= broadcast_rows else kept
