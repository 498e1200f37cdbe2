"""Hand-worked session gap profiles and oversized-session flags on a few built rows."""

from __future__ import annotations

import pandas as pd

from clueflow.plans import profiling

HOUR = 3_600_000


def _write_events(folder, rows):
    df = pd.DataFrame(rows, columns=["session_id", "event_index", "elapsed_time"])
    df.to_parquet(folder / "game_events.parquet", index=False)
    return str(folder)


def test_session_gap_profile_by_hand(spark, tmp_path):
    late = 25090123000000001  # starts 2025-09-01 23:00 UTC
    rows = [
        (late, 0, 0),
        (late, 1, HOUR // 2),  # 23:30
        (late, 2, HOUR + 100_000),  # 00:01:40 next day: a resume on a later day, not an hour gap
        (late, 3, HOUR),  # steps back 100 s
        (late, 4, 3 * HOUR),  # a two-hour pause
        (late, 4, 3 * HOUR),  # collector retry of the same event
        (25090110000000002, 0, 5),  # a session of one event
    ]
    data_dir = _write_events(tmp_path, rows)
    got = {r["session_id"]: r.asDict() for r in profiling.session_gap_profile(spark, data_dir).collect()}
    assert got[late] == {
        "session_id": late, "events": 5, "negative_steps": 1, "hour_gaps": 1, "next_day_resumes": 1,
        "largest_step_ms": 2 * HOUR, "hour_gap_ms": 2 * HOUR, "span_ms": 3 * HOUR,
    }
    single = got[25090110000000002]
    assert (single["events"], single["negative_steps"], single["hour_gaps"], single["next_day_resumes"]) == (1, 0, 0, 0)
    assert single["largest_step_ms"] is None and single["hour_gap_ms"] == 0 and single["span_ms"] == 0


def test_session_gap_profile_counts_each_midnight_once(spark, tmp_path):
    sid = 25090122000000003  # starts 2025-09-01 22:00 UTC; the steps cross midnight once
    rows = [(sid, i, i * HOUR // 2) for i in range(8)]  # 22:00 to 01:30, half-hour steps
    data_dir = _write_events(tmp_path, rows)
    (r,) = profiling.session_gap_profile(spark, data_dir).collect()
    assert (r["events"], r["hour_gaps"], r["next_day_resumes"], r["largest_step_ms"]) == (8, 0, 1, HOUR // 2)


def test_kiosk_session_report_flags_count_and_span(spark, tmp_path):
    received = pd.Timestamp("2025-09-02 00:00:00")
    rows = []
    for s in range(20):  # ordinary sessions of three events
        rows += [(25090100000000000 + s, i, i * 1000, 0, "0-4", received) for i in range(3)]
    hot = 25090100999999999
    rows += [(hot, i, i * 1000, i % 23, ("0-4", "5-12", "13-22")[i % 3], received) for i in range(100)]
    rows.append((hot, 0, 0, 0, "0-4", received))  # a retry of the hot session's first event
    slow = 25090100000000077
    rows += [(slow, 0, 0, 3, "0-4", received), (slow, 1, 8 * 24 * HOUR, 4, "0-4", received)]
    df = pd.DataFrame(rows, columns=["session_id", "event_index", "elapsed_time", "level", "level_group", "received_at"])
    df["level"] = df["level"].astype("int32")
    df["received_at"] = df["received_at"].astype("datetime64[us]")
    df.to_parquet(tmp_path / "game_events.parquet", index=False)
    got = {r["session_id"]: r for r in profiling.kiosk_session_report(spark, str(tmp_path)).collect()}
    assert set(got) == {hot, slow}
    # 22 sessions: twenty of 3 events, one of 2 and one of 100; the median is 3.
    assert got[hot]["reason"] == "events" and got[hot]["events"] == 100
    assert got[hot]["events_vs_median"] == 100 / 3 and got[hot]["share_of_events"] == 100 / 162
    assert (got[hot]["levels"], got[hot]["level_groups"]) == (23, 3)
    assert got[slow]["reason"] == "span" and got[slow]["span_hours"] == 192.0
