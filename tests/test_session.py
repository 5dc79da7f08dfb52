"""Where outputs go when the session names no folder of its own."""

from __future__ import annotations

import cardknn.session as session


def test_output_root_without_settings_is_stable(spark, monkeypatch):
    monkeypatch.setattr(session, "_conf", lambda spark, key: None)
    first = session.output_root(spark)
    assert first.endswith("/cardknn")
    assert session.output_root(spark) == first
    assert spark.sparkContext.getCheckpointDir() is not None


def test_output_root_follows_the_setting(spark):
    assert session.output_root(spark) == spark.conf.get(session.OUTPUT_DIR_CONF).rstrip("/")
