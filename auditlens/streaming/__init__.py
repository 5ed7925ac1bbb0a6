"""Structured Streaming versions of landing, upserting, detections and summaries.

Streams read files as they are appended to a folder.  Every job keeps its
progress in a checkpoint folder and writes its output so that replaying a
micro-batch after a stop gives the same result:

* landing and upserting append only events the table does not hold yet, so
  a replayed batch adds nothing twice;
* summaries write each micro-batch's partial aggregate under its batch id,
  replacing that batch's folder on replay, and the current result is the
  merge of all partials;
* search alerts go to Spark's file sink, whose commit log makes each batch
  visible exactly once.

No watermark drops late rows: a late event simply lands in the partial of the
batch that reads it, and the merged result counts it.
"""
