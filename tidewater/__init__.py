"""tidewater: keyed analytics over water-gauge telemetry on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions that compose
with ``DataFrame.transform``. Batch tables and Structured Streaming share the
same operators wherever Spark allows it.

Layout:

* ``sources``   - readers for the gauge tables, landed text, the message log.
* ``functions`` - Column builders: line parsing, report and alert text.
* ``operators`` - windows, sessions, per-key running state, thresholds,
  watermark and lateness rules, registry joins, approximate statistics.
* ``sinks``     - file, columnar, JDBC and user-written sinks.
* ``streaming`` - checkpointed streaming jobs built from the operators.
* ``plans``     - ready-made jobs ``(spark, data_dir) -> DataFrame`` over the
  gauge tables.
"""

__all__ = ["session"]
