"""Forwarding events that match a standing search, as they arrive.

The search's filters are ordinary column predicates on the stream; matches
go to Spark's file sink, whose commit log makes each micro-batch's files
visible exactly once, so a stop and restart neither loses nor repeats an
alert.  Reading the sink folder with Spark reads only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlens.operators.search import search
from auditlens.streaming.sources import run_to_end


def stream_search_alerts(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, **filters):
    """Append every streamed row matching ``filters`` (as in ``search``) to the Parquet sink folder."""
    matches = search(stream, **filters)
    writer = matches.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run_to_end(writer, checkpoint, trigger)
