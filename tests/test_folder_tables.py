"""Streams over a table stored as a folder of part files, and strict parsing of messages."""

import os

from gridpulse.operators.conform import normalize_messages, validate_messages
from gridpulse.plans import common
from tests.helpers import envelope, reading_json


def test_a_message_is_exactly_one_object(spark):
    common.prepare(spark)
    good = reading_json()
    # Made-up messages: trailing text, two objects, a broken-out array, a repeated key, a newline after the time.
    values = [good, f"{good} x", f"{good}{good}", f"{good},{good}", f"{good}],[1", good[:-1] + ', "status": "fault"}', reading_json(ts="2024-03-01T00:00:00.000Z\n"), f" {good}\n"]
    messages = envelope(spark, values)
    verdicts = {r.offset: list(r.reasons) for r in validate_messages(messages).collect()}
    assert verdicts == {0: [], 1: ["corrupt"], 2: ["corrupt"], 3: ["corrupt"], 4: ["corrupt"], 5: [], 6: ["no_time"], 7: []}
    assert {r.offset: r.status for r in normalize_messages(messages).collect()}[5] == "fault"
