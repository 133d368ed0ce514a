"""burrow: incremental, layered analytics for rodent-inspection records on Apache Spark.

Layers:
  bronze  - raw source rows landed as JSON batches past a resumable (created_at, id) cursor
  silver  - validated, cleaned rows merged newer-wins into one current-state table
  gold    - borough summary, monthly trends and zip-code hotspots, guarded by shape checks

Every transformation is a ``DataFrame -> DataFrame`` function built from native Spark
expressions; I/O sits at the edges so batch jobs and Structured Streaming share the code.
"""

__version__ = "0.1.0"
