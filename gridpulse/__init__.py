"""gridpulse: Spark jobs for battery-storage telemetry.

Readings from battery energy storage units arrive as JSON messages on a topic,
as stored history, as JSON-lines exports and as pretty-printed history dumps.
The package brings them to one typed reading, validates them, lands them as
partitioned Parquet and computes the fleet analytics built on top.

Layout:

- ``schema``      field names, ranges, status and alert vocabularies
- ``session``     time zone and shared work-folder helpers
- ``functions``   column expressions (ids, numbers, times, JSON)
- ``sources``     topic, file and table readers
- ``operators``   DataFrame -> DataFrame transformations and analytics
- ``sinks``       batch writers (Parquet, CSV, JDBC, compaction)
- ``streaming``   Structured Streaming jobs built on the operators
- ``plans``       ready-made jobs over a folder of tables, one per report
"""

__version__ = "0.1.0"
