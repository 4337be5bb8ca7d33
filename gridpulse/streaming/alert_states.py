"""Changes of alert state: one notice when a device starts to breach a rule, one when it stops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridpulse.operators.analytics import THRESHOLD_RULES
from gridpulse.operators.conform import valid_readings

CHANGE = "partition int, offset long, rule string, device_id string, event_micros long, state string, value double"
STATE = "devices array<string>, newest array<long>, firing array<long>"  # one bit of firing for each rule
COLUMNS = [column.split()[0] for column in CHANGE.split(", ")]
ORDER = ["ingest_time", "partition", "offset"]
GROUPS = 256


def _changes(rules) -> callable:
    """The state function: per device of a group it keeps the newest event time and which rules fire."""
    names = np.array([name for name, *_ in rules], dtype=object)

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, newest, firing = state.get if state.exists else ([], [], [])
        rows = pd.concat(frames, ignore_index=True)
        codes, devices = pd.factorize(np.concatenate([np.array(known, dtype=object), rows.device_id.to_numpy(dtype=object)]))
        added = len(devices) - len(known)
        newest = np.append(np.array(newest, dtype=np.int64), np.full(added, np.iinfo(np.int64).min))
        firing = np.append(np.array(firing, dtype=np.int64), np.zeros(added, dtype=np.int64))

        rows = rows.assign(device=codes[len(known):]).sort_values(["device", *ORDER])
        times = rows.groupby("device").event_micros
        before = times.cummax().groupby(rows.device).shift(fill_value=np.iinfo(np.int64).min)
        rows = rows[rows.event_micros > np.maximum(before, newest[rows.device])]  # retries and late readings change nothing
        device, found = rows.device.to_numpy(), []
        newest[device] = rows.event_micros  # of a device's readings, the last one stays
        for i, (_, measure, comparison, limit) in enumerate(rules):
            value = rows[measure].to_numpy(dtype=float)
            at = np.flatnonzero(~np.isnan(value))
            breached, of = value[at] > limit if comparison == ">" else value[at] < limit, device[at]
            fired = np.append(False, breached[:-1])[:len(at)]
            first = np.flatnonzero(np.diff(of, prepend=-1))
            fired[first] = firing[of[first]] >> i & 1
            turns = breached != fired
            found.append((at[turns], np.full(turns.sum(), i), breached[turns], value[at[turns]]))
            last = np.flatnonzero(np.diff(of, append=-1))
            firing[of[last]] = firing[of[last]] & ~(1 << i) | breached[last].astype(np.int64) << i
        state.update((list(devices), newest.tolist(), firing.tolist()))
        at, rule, breached, value = map(np.concatenate, zip(*found))
        if len(at):
            changed = rows[["partition", "offset", "device_id", "event_micros"]].iloc[at]
            yield changed.assign(rule=names[rule], state=np.where(breached, "firing", "cleared"), value=value)[COLUMNS]

    return follow


def alert_state_changes(messages: DataFrame, rules=THRESHOLD_RULES, groups: int = GROUPS) -> DataFrame:
    """One row per change of a device's state under a threshold rule, from a stream of topic messages.

    Every rule starts as cleared. A valid reading counts if its event time is
    later than that of all valid readings of its device delivered before it;
    delivery order is ingest time, partition, offset. A null measure leaves
    its rule's state as it is. Across batches the source must deliver in order.
    Equal input gives equal rows whatever the batches are.

    Devices are dealt into ``groups`` by a hash of their id, and each group is
    followed as a whole, since a call for every device would cost more than its
    readings do. A task holds one group's readings of a micro-batch at a time, so the
    batch limit of the source bounds it. Restarts on a checkpoint need the number of groups it began with.
    """
    measures = sorted({measure for _, measure, *_ in rules})
    group = F.pmod(F.xxhash64("device_id"), F.lit(groups)).alias("device_group")
    rows = valid_readings(messages).select(group, "device_id", *ORDER, F.unix_micros("event_time").alias("event_micros"), *measures)
    changes = rows.groupBy("device_group").applyInPandasWithState(_changes(tuple(rules)), CHANGE, STATE, "append", GroupStateTimeout.NoTimeout)
    return changes.select("partition", "offset", "rule", "device_id", F.timestamp_micros("event_micros").alias("event_time"), "state", "value")
