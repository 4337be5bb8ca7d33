"""Record conformance: one canonical reading from any of the record shapes.

Readings arrive in three shapes: the live message (numbers, ISO timestamp,
``alerts`` array), the pretty-printed history dump (the live shape in one JSON
array) and the all-string export line (quoted numbers, no timestamp, a single
``alert`` string). Everything here is built from Spark SQL expressions. JSON
is parsed into a VARIANT and the reading fields are taken out in one cast to
a struct of VARIANTs, so each field's JSON type is known exactly (a number is
told apart from a quoted number, a JSON null from a missing key).

The work is laid out as successive projections over named columns (fields,
their types, canonical values, verdict), so each field is extracted and typed
once per row. Rows are kept or dropped by verdict with :func:`keep_rows`,
which stops the optimizer from re-evaluating the whole conformance inside a
pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.ids import canonical_device_id
from gridpulse.functions.numbers import decimal_text_to_double, is_finite
from gridpulse.functions.times import parse_iso_instant
from gridpulse.schema import ALERT_NAMES, FIXED_PARSE, MEASURES, RANGES, STATUSES

READING = ["device_id", "event_time", *MEASURES, "status", "alerts"]
CANONICAL = ["partition", "offset", "ingest_time", *READING]
DUMP_COLUMNS = ["path", "pos", *READING]

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Fields read from a reading object, each kept as a VARIANT so its JSON type stays known.
FIELDS = ("device_id", "timestamp", *MEASURES, "status", "alerts", "alert")
FIELD_STRUCT = "struct<" + ",".join(f"{n}:variant" for n in FIELDS) + ">"


def object_fields(v: Column) -> Column:
    """Struct of the reading fields of a VARIANT object, each a VARIANT; null if not an object."""
    return F.try_variant_get(v, "$", FIELD_STRUCT)


def _string(n: str) -> Column:
    return F.when(F.col(f"_t_{n}") == "STRING", F.variant_get(F.col(f"_f.{n}"), "$", "string"))


def _measure(n: str) -> Column:
    """A measure as a double: a JSON number, or text holding a decimal number; text NaN gives NaN."""
    kind = F.col(f"_t_{n}")
    numeric = kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(F.col(f"_f.{n}"), "$", "double")).when(
        kind == "STRING", decimal_text_to_double(F.variant_get(F.col(f"_f.{n}"), "$", "string"))
    )


def _alerts() -> Column:
    """Strings of the ``alerts`` array in order; else ``[alert]``; else empty."""
    kind = F.col("_t_alerts")
    arr = F.col("_f.alerts")
    only_strings = F.transform(
        F.filter(F.variant_get(arr, "$", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING"),
        lambda x: F.variant_get(x, "$", "string"),
    )
    single = _string("alert")
    return (
        F.when(kind == "ARRAY<STRING>", F.variant_get(arr, "$", "array<string>"))
        .when(kind.startswith("ARRAY"), only_strings)
        .when(single.isNotNull(), F.array(single))
        .otherwise(F.array().cast("array<string>"))
    )


def reasons_column(parseable: Column | None = None) -> Column:
    """Sorted distinct failure names of a conformed row.

    Expects the canonical columns plus ``_bad_measure`` and
    ``_out_of_range``. A row that is not ``parseable`` has only ``corrupt``.
    """
    known_alerts = F.array(*[F.lit(a) for a in ALERT_NAMES])
    checks = [
        ("bad_measure", F.col("_bad_measure")),
        ("no_device", F.col("device_id").isNull()),
        ("no_time", F.col("event_time").isNull()),
        ("out_of_range", F.col("_out_of_range")),
        ("unknown_alert", F.size(F.array_except(F.col("alerts"), known_alerts)) > 0),
        ("unknown_status", ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    if parseable is None:
        return found
    return F.when(parseable, found).otherwise(F.array(F.lit("corrupt")))


def conform_objects(df: DataFrame, v: Column, keep: list, with_time: bool = True) -> DataFrame:
    """Canonical reading, ``parseable``, ``reasons`` and ``valid`` of each row's VARIANT ``v``.

    ``keep`` columns (names or aliased expressions) come first. A row whose
    ``v`` is not a JSON object is not ``parseable`` and has only the reason
    ``corrupt``.
    """
    fields = df.select(*keep, object_fields(v).alias("_f"))
    names = [c for c in fields.columns if c != "_f"]
    typed = fields.select(
        *names,
        "_f",
        F.col("_f").isNotNull().alias("parseable"),
        *[F.schema_of_variant(F.col(f"_f.{n}")).alias(f"_t_{n}") for n in FIELDS],
    )
    time_col = parse_iso_instant(_string("timestamp")) if with_time else F.lit(None).cast("timestamp")
    present = [
        (F.col(f"_t_{m}").isNotNull() & (F.col(f"_t_{m}") != "VOID")).alias(f"_p_{m}") for m in MEASURES
    ]
    values = typed.select(
        *names,
        "parseable",
        canonical_device_id(_string("device_id")).alias("device_id"),
        time_col.alias("event_time"),
        *[_measure(m).alias(m) for m in MEASURES],
        _string("status").alias("status"),
        _alerts().alias("alerts"),
        *present,
    )
    bad = F.lit(False)
    out = F.lit(False)
    for m in MEASURES:
        x = F.col(m)
        lo, hi = RANGES[m]
        bad = bad | (F.col(f"_p_{m}") & ~F.coalesce(is_finite(x), F.lit(False)))
        out = out | F.coalesce(is_finite(x) & ((x < lo) | (x > hi)), F.lit(False))
    flagged = values.select(*names, "parseable", *READING, bad.alias("_bad_measure"), out.alias("_out_of_range"))
    verdict = reasons_column(F.col("parseable"))
    return flagged.select(*names, "parseable", *READING, verdict.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def keep_rows(df: DataFrame, condition: str, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where the boolean column ``condition`` holds, projected to ``columns``.

    Written as a generator over a zero-or-one element array rather than a
    filter: a filter on a computed column is pushed below the projection
    that computes it with the whole expression inlined, which would evaluate
    the conformance twice per row.
    """
    row = F.struct(*[F.col(c) for c in columns])
    empty = F.array().cast(f"array<struct<{_struct_ddl(df, columns)}>>")
    return df.select(F.inline(F.when(F.col(condition), F.array(row)).otherwise(empty)))


def _struct_ddl(df: DataFrame, columns: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ",".join(f"`{c}`:{types[c]}" for c in columns)


def valid_rows(conformed: DataFrame, columns: list[str]) -> DataFrame:
    """Conformed rows that pass validation, projected to ``columns``."""
    return keep_rows(conformed, "valid", columns)


def invalid_rows(conformed: DataFrame, columns: list[str]) -> DataFrame:
    """Conformed rows that fail validation, projected to ``columns``."""
    return keep_rows(conformed.withColumn("_invalid", ~F.col("valid")), "_invalid", columns)


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text, dropping the other envelope columns."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def one_json_value(text: Column) -> Column:
    """The JSON value that makes up the whole text; null if anything else stands before or after it.

    The parser stops after the first value, so the text is parsed as the first
    of two elements. The second is a hash of the text: a text that closes the
    array early can't have its own hash there.
    """
    mark = F.xxhash64(text)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "long") == mark), F.get(pair, F.lit(0)))


def conform_values(df: DataFrame, keep: list | None = None) -> DataFrame:
    """Rows of JSON text in ``value`` with their canonical reading and verdict.

    Adds ``value_text`` (the value as UTF-8 text), ``parseable``, the
    canonical reading columns, ``reasons`` and ``valid``; ``keep`` columns
    come first.
    """
    text = df.select(*(keep or []), F.col("value").cast("string").alias("value_text"))
    names = text.columns
    return conform_objects(text, one_json_value(F.col("value_text")), names)


def conform_messages(messages: DataFrame) -> DataFrame:
    """Every message with its canonical reading, ``parseable``, ``valid`` and ``reasons``.

    The input has the topic envelope columns (``value``, ``partition``,
    ``offset``, ``timestamp``). The result is the shared base of
    normalisation, validation and quarantine.
    """
    keep = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("ingest_time")]
    return conform_values(messages, keep)


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Canonical reading of every message whose value is a JSON object.

    Null, empty, truncated and non-object values give no row.
    """
    return keep_rows(conform_messages(messages), "parseable", CANONICAL)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message marked valid or invalid with its sorted failure names."""
    return conform_messages(messages).select("partition", "offset", "valid", "reasons")


def valid_readings(messages: DataFrame) -> DataFrame:
    """Canonical readings of the messages that pass validation."""
    return keep_rows(conform_messages(messages), "valid", CANONICAL)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages failing validation with their raw text and reasons."""
    kept = invalid_rows(conform_messages(messages), ["partition", "offset", "ingest_time", "value_text", "reasons"])
    return kept.withColumnRenamed("value_text", "value")


def explode_alerts(readings: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per reported alert with its 0-based position; repeats kept."""
    return readings.select(
        *keys, F.posexplode("alerts").alias("pos", "alert"), "device_id", "event_time"
    ).select(*keys, F.col("pos").cast("int").alias("pos"), "device_id", "event_time", "alert")


def dump_elements(dumps: DataFrame) -> DataFrame:
    """Elements of pretty-printed dump files as VARIANTs ``_e`` with their 0-based ``pos``.

    Each ``body`` is one JSON array. Its elements are parsed one by one, each
    into a value of its own, so only an element's size is limited and not the
    file's. A file without elements gives one row with a null ``pos``;
    ``whole`` tells whether its body is a valid array and nothing else.
    """
    # As in one_json_value, a last element with the body's hash shows that the array ends where the body does.
    mark, after = F.xxhash64("body"), F.substring_index("body", "]", -1)
    opened = F.when(F.trim(after, F.lit(" \t\r\n")) == "", F.substr("body", F.lit(1), F.length("body") - F.length(after) - 1))
    marked = lambda comma: F.from_json(
        F.concat(opened, F.lit(comma), mark.cast("string"), F.lit("]")), "array<variant>",
        {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    # Without the comma only an empty array is valid, which then holds nothing but the mark.
    empty = F.when(F.size(marked("")) == 1, marked(""))
    parsed = dumps.select("path", mark.alias("_mark"), F.coalesce(marked(","), empty).alias("_all"))
    whole = F.coalesce(F.try_variant_get(F.try_element_at("_all", F.lit(-1)), "$", "long") == F.col("_mark"), F.lit(False))
    judged = parsed.select("path", "_all", whole.alias("whole"))
    elements = F.when(F.col("whole") & (F.size("_all") > 1), F.slice("_all", F.lit(1), F.size("_all") - 1))
    return judged.select("path", "whole", elements.alias("_all")).select("path", "whole", F.posexplode_outer("_all").alias("pos", "_e"))


def conform_dumps(dumps: DataFrame) -> DataFrame:
    """Readings of dump files with ``valid`` and ``reasons``, and the rows with a null ``pos`` of :func:`dump_elements`."""
    conformed = conform_objects(dump_elements(dumps), F.col("_e"), ["path", F.col("pos").cast("int").alias("pos"), "whole"])
    # An element that is not an object has no fields; it is judged on them like any other reading.
    return conformed.withColumn("reasons", F.when(F.col("parseable"), F.col("reasons")).otherwise(
        F.array(*[F.lit(r) for r in ("no_device", "no_time", "unknown_status")])
    )).withColumn("valid", F.size("reasons") == 0)


def dump_readings(dumps: DataFrame) -> DataFrame:
    """Readings of pretty-printed dump files, plus ``valid`` and ``reasons``.

    A body that is not a valid JSON array gives no rows.
    """
    return conform_dumps(dumps).filter("pos is not null")


def invalid_dump_files(conformed: DataFrame) -> DataFrame:
    """Dump files, as :func:`conform_dumps` gives them, whose body is not a valid JSON array."""
    return conformed.filter("pos is null and not whole").select("path")


def normalize_bulk_lines(lines: DataFrame) -> DataFrame:
    """Canonical readings of all-string JSON lines; event time is always null."""
    conformed = conform_objects(lines, one_json_value(F.col("line")), ["path", "line_no"], with_time=False)
    return keep_rows(conformed, "parseable", ["path", "line_no", *READING])


def fixed_parse_messages(messages: DataFrame) -> DataFrame:
    """The fixed ten-field parse of every message value, as the ingest jobs apply it.

    Fields are read as declared: strings as they are, measures as 32-bit
    floats from JSON numbers (a quoted number gives null), ``alerts`` as JSON
    text. A value that is not a JSON object gives all nulls. Each value is
    parsed once, into a struct whose fields are then taken out.
    """
    return messages.select(F.from_json(F.col("value").cast("string"), FIXED_PARSE).alias("_r")).select("_r.*")
