"""Buyer sessions kept current from a stream of purchases.

A late purchase can extend a session or join two, so a session stays open until
no purchase that still counts can touch it. Each micro-batch joins its purchases
with the sessions left open by the batch before, and writes both kinds in one
commit: final sessions, never to change again, and the open ones that the next
batch starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap.operators.behaviour import SESSION_GAP_MS, join_sessions, session_slots
from spendmap.streaming.jobs import LATENESS_MS
from spendmap.streaming.sinks import SettlingTable

SESSION_SCHEMA = "ip_num bigint, session_start bigint, session_end bigint, purchases bigint, total double"


def buyer_sessions(
    purchases: DataFrame, sessions: SettlingTable, checkpoint: str, gap_ms: int = SESSION_GAP_MS
) -> DataStreamWriter:
    """Keep the sessions of every valid address current in ``sessions``.

    Purchases up to four days older than the newest one of earlier batches count;
    older ones are dropped. A session is final once it ended more than four days
    and a gap before the newest purchase: whatever may still come starts a session
    of its own. So the result is always that of a batch computation over the
    purchases that counted, and only sessions of the last four days are carried
    on. A replayed batch writes nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, now = sessions.clock(batch, batch_id)
        counted = batch if before is None else batch.where(F.col("event_ts") >= before - LATENESS_MS)
        pieces = session_slots(counted, gap_ms).unionByName(sessions.open_rows(batch.sparkSession, batch_id - 1))
        closed = F.lit(False) if now is None else F.col("session_end") + gap_ms < now - LATENESS_MS
        sessions.write(join_sessions(pieces, gap_ms).withColumn("final", closed), batch_id)

    return purchases.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
