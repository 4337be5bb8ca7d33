"""Ready-made jobs over a folder of tables.

Each job is a function ``job(spark, folder) -> DataFrame``: ``folder`` holds
the Parquet tables ``bess_messages``, ``bess_history``, ``bulk_lines``,
``history_dumps`` and ``inspection_rows``. Jobs that store data write below
the session's ``spark.checkpoint.dir`` (see :mod:`gridpulse.session`) in a
fresh folder per run, and return what they stored, read back.
"""
