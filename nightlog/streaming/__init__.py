"""Structured Streaming versions of the jobs.

Every job reads files arriving in a folder (one shard or script per file) with
an explicit schema, keeps its progress in a checkpoint folder, and writes
through a sink that makes a restart neither lose nor repeat rows:

* append-only results go to the Parquet file sink, whose commit log makes each
  micro-batch visible exactly once;
* results that change as a whole are published per micro-batch as a snapshot,
  which readers see only when it is complete;
* word counts are published as change sets, folded into a base table now and
  then, and read back as the latest count of each word.
"""

__all__ = [
]
