"""CSV line ingestion against Python's csv module, on the shipped uploads and on made-up lines."""

import csv
import io

import pandas as pd

from clueflow.plans import ingest
from clueflow.sources.event_lines import parse_event_lines

INTS = {"session_id", "event_index", "elapsed_time", "level", "fullscreen", "hq", "music"}
FLOATS = {"page", "room_coor_x", "room_coor_y", "screen_coor_x", "screen_coor_y", "hover_duration"}


def _brute(raw: pd.DataFrame) -> dict:
    """Expected events keyed by (session_id, event_index), written with the csv module."""
    out = {}
    headers = {}
    for r in raw.sort_values(["file_name", "line_no"]).itertuples():
        line = r.line.lstrip("﻿").removesuffix("\r")
        if r.line_no == 1:
            headers[r.file_name] = [h.strip() for h in next(csv.reader(io.StringIO(line)))]
            continue
        header = headers.get(r.file_name)
        if header is None or not line.strip():
            continue
        fields = next(csv.reader(io.StringIO(line)), [])
        if len(fields) != len(header):
            continue
        rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
        try:
            if rec.get("session_id") is None or rec.get("event_index") is None:
                continue
            typed = {}
            for k, v in rec.items():
                if v is None:
                    typed[k] = None
                elif k in INTS:
                    if not v.lstrip("+-").isdigit():
                        raise ValueError
                    typed[k] = int(v)
                elif k in FLOATS:
                    typed[k] = float(v)
                else:
                    typed[k] = v
        except ValueError:
            continue
        key = (typed["session_id"], typed["event_index"])
        out[key] = typed  # later (file, line) wins: rows are visited in that order
    return out


def test_ingest_matches_csv_module(spark, sf01):
    raw = pd.read_parquet(f"{sf01}/raw_event_lines.parquet")
    expected = _brute(raw)
    got = {(r.session_id, r.event_index): r.asDict() for r in ingest.ingest_event_lines(spark, sf01).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col, v in row.items():
            g = got[key][col]
            if isinstance(v, float):
                assert abs(g - v) <= 1e-9 * max(1.0, abs(v)), (key, col, g, v)
            else:
                assert g == v, (key, col, g, v)


def test_made_up_lines(spark):
    # Made-up upload: reordered header with a byte-order mark, quoted commas and quotes, CR endings,
    # a truncated line, a non-numeric level, a blank line and a re-sent copy.
    lines = [
        "﻿event_index,session_id,level,text,page\r",
        '0,7,1,"a, ""quoted"" line",\r',
        '1,7,2,plain,3.5\r',
        '2,7,x,bad,\r',
        '3,7\r',
        "\r",
        '1,7,2,plain,3.5\r',
    ]
    raw = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    events, quarantine = parse_event_lines(raw)
    rows = {r.event_index: r for r in events.collect()}
    assert set(rows) == {0, 1}
    assert rows[0].text == 'a, "quoted" line' and rows[0].page is None and rows[0].level == 1
    assert rows[1].page == 3.5 and rows[1].session_id == 7
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert set(reasons) == {4, 5, 6}
