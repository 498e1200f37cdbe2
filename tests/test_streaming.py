"""Streaming jobs: a stop and restart over files arriving in two waves equals one batch run."""

import glob
import os
import shutil

from pyspark.sql import functions as F
from clueflow.sources.tables import distinct_events
from clueflow.streaming import events as S
from tests.oracle import assert_same


def _waves(spark, odd, tmp_path):
    events = spark.read.parquet(f"{odd}/game_events.parquet")
    staged = str(tmp_path / "staged")
    # Shuffled chunks so repeats of one event can land in different files and waves.
    events.repartition(6, F.rand(7)).write.parquet(staged)
    files = sorted(glob.glob(f"{staged}/part-*.parquet"))
    source = str(tmp_path / "source")
    os.makedirs(source)
    return events, files, source


def test_stream_ingest_survives_restart(spark, odd, tmp_path):
    events, files, source = _waves(spark, odd, tmp_path)
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    for f in files[:3]:
        shutil.copy(f, source)
    S.start_event_ingest(S.event_stream(spark, source, 1), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    for f in files[3:]:
        shutil.copy(f, source)
    S.start_event_ingest(S.event_stream(spark, source, 2), out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert first < got.count()
    assert_same(got, distinct_events(events).toPandas())
