"""Running streaming queries to completion over the data available now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available in the source, then stop.

    With the same ``checkpoint`` a later call resumes where this one
    stopped: committed offsets are skipped, an interrupted batch is redone.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
