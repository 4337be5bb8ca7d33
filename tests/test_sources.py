from gridpulse.sources.files import json_document_scan, json_lines_scan, text_files
from gridpulse.sources.topic import kafka_options


def test_kafka_options_default_latest_and_prefix_client_settings():
    opts = kafka_options("b1:9092,b2:9092", "bess-telemetry", client={"request.timeout.ms": "60000", "kafka.retries": "5"})
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "bess-telemetry",
        "startingOffsets": "latest",
        "kafka.request.timeout.ms": "60000",
        "kafka.retries": "5",
    }
    bounded = kafka_options("b:9092", "t", "earliest", "latest", max_offsets_per_trigger=1000, min_partitions=64)
    assert bounded["endingOffsets"] == "latest" and bounded["maxOffsetsPerTrigger"] == "1000" and bounded["minPartitions"] == "64"


def test_json_scans(spark, scratch):
    # Made-up export files for the test.
    with open(f"{scratch}/lines.json", "w") as fh:
        fh.write('{"device_id":"bess-7","voltage":"380.25","alert":"over_current"}\n{"device_id":"bess-8","volt\n')
    with open(f"{scratch}/dump.json", "w") as fh:
        fh.write('[\n  {"device_id": "bess-1", "voltage": 370.5},\n  {"device_id": "bess-2", "voltage": 371}\n]\n')
    lines = json_lines_scan(spark, f"{scratch}/lines.json", "device_id string, voltage string, alert string, _corrupt_record string").collect()
    assert lines[0].voltage == "380.25" and lines[1]._corrupt_record is not None
    dump = json_document_scan(spark, f"{scratch}/dump.json", "device_id string, voltage double").collect()
    assert [(r.device_id, r.voltage) for r in dump] == [("bess-1", 370.5), ("bess-2", 371.0)]
    whole = text_files(spark, f"{scratch}/dump.json", whole_files=True).collect()
    assert len(whole) == 1 and whole[0].body.startswith("[")


def test_tune_for_scale_sets_session(spark):
    from gridpulse.session import tune_for_scale

    before = spark.conf.get("spark.sql.shuffle.partitions")
    tune_for_scale(spark, {"spark.sql.shuffle.partitions": before})
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
