"""Tests that the session used to compute gold metrics is tuned for the size of the job."""

import pytest

from smeltery.incremental import updates

HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@pytest.mark.parametrize("own_limit", [None, "1m"])
def test_reader_session_inherits_caller_conf(spark, empty, monkeypatch, own_limit):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "37")
    caller_session.conf.unset(HASH_JOIN_THRESHOLD_KEY)
    if own_limit:
        caller_session.conf.set(HASH_JOIN_THRESHOLD_KEY, own_limit)
    monkeypatch.setattr(updates, "updatable_warehouse", lambda *_: None)
    monkeypatch.setattr(
        updates, "apply_and_measure", lambda warehouse, batches, reader: reader
    )
    reader_session = updates.update_warehouse(caller_session, empty)
    assert reader_session is not caller_session
    assert reader_session.conf.get("spark.sql.shuffle.partitions") == "37"
    assert reader_session.conf.get(HASH_JOIN_THRESHOLD_KEY) == (own_limit or "64m")
