"""Join-side sizing: broadcast a side only after checking how big it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import shared_root

BROADCAST_ROWS = 1_000_000  # largest side, in rows, that is shipped whole to every task
BROADCAST_BYTES = 256 << 20  # largest side, as the length of its rows in JSON


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise ``df`` (a checkpoint in the shared folder) and mark it for broadcast
    when it has at most ``max_rows`` rows of together at most ``max_bytes``.

    A larger side is returned unmarked, so the planner falls back to a shuffle
    join (with adaptive skew-join splitting of hot keys).
    """
    shared_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    width = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in saved.columns])))
    size = saved.agg(F.count("*").alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(saved) if size.rows <= max_rows and size.bytes <= max_bytes else saved
