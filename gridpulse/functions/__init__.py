"""Column expressions shared by the jobs: ids, numbers, times and JSON."""

from gridpulse.functions.ids import canonical_device_id, trim_space
from gridpulse.functions.numbers import (
    decimal_text_to_double,
    is_finite,
    round_half_away,
    shortest_text,
)
from gridpulse.functions.times import (
    iso_millis,
    parse_iso_instant,
    partition_file_name,
    partition_path,
    time_part_columns,
)

__all__ = [
    "canonical_device_id",
    "trim_space",
    "decimal_text_to_double",
    "is_finite",
    "round_half_away",
    "shortest_text",
    "iso_millis",
    "parse_iso_instant",
    "partition_file_name",
    "partition_path",
    "time_part_columns",
]
