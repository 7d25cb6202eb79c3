"""Structured Streaming versions of the ingest and report jobs.

Purchases and feed files land in folders as new files; the streams here
pick them up file by file, conform them with the same expressions as the
batch jobs and keep their outputs exactly once across restarts:

* row-by-row outputs (ingest, orphans, loyalty flags) go to Spark's file
  sink, whose commit log makes every micro-batch appear once;
* running aggregates keep their totals in Spark's state store and write the
  rows a micro-batch changed into a folder named after the batch, which a
  replayed batch overwrites rather than duplicates;
* feed files are parsed whole, one micro-batch at a time, with the batch
  CSV loader, so every file is loaded or quarantined exactly once.
"""
