"""vitalwatch: vital-sign telemetry monitoring as Spark DataFrame and Structured Streaming jobs.

Subpackages:
  functions  column expressions (payload decoding, JSON, grading rule, times, list cells)
  operators  DataFrame transforms (envelopes, archive, history, reports, registry, replay)
  sources    readers and writers (Parquet tables, file-backed topic log, CSV files)
  streaming  streaming queries (monitor, archive, stateful tallies) and retry-safe sinks
  plans      named jobs that take a folder of tables and return a DataFrame
"""
