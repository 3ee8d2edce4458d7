"""Landed API responses, landed CSV lines and published tables, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelworks.sources import api, delimited, landed, store

RESPONSE_SCHEMA = (
    "response_id bigint, area_code string, indicator_code string, attempt int, url string, "
    "status int, body string, error string, fetched_at timestamp"
)
# Made-up response bodies for the test: metadata plus records, and broken variants.
GOOD = '[{"page": 1}, [{"date": "2020", "value": 1.5}, {"date": "2021", "value": null}, {"date": "2020", "value": 1.5}]]'
EMPTY = '[{"page": 1}, null]'
TRUNCATED = '[{"page": 1}, [{"date": "2020", "val'
HTML = "<html><body>Service unavailable</body></html>"
MESSAGE = '[{"message": "Invalid value"}]'


def _responses(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    full = [(i, a, ind, att, f"https://x.invalid/{a}/{ind}", st, body, err, t0) for i, (a, ind, att, st, body, err) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def _dims(spark):
    areas = spark.createDataFrame([("A", "Area A", None), ("B", "Area B", True)], "area_code string, area_name string, is_benchmark boolean")
    indicators = spark.createDataFrame(
        [("I", "Ind", "EVI")], "indicator_code string, indicator_name string, indicator_group string"
    )
    return areas, indicators


def test_first_valid_attempt_and_failures(spark):
    rows = [
        ("A", "I", 1, 503, None, None),
        ("A", "I", 2, 200, GOOD, None),
        ("A", "I", 3, 200, '[{"page": 1}, [{"date": "2019", "value": 9.0}]]', None),
        ("B", "I", 1, 200, EMPTY, None),
        ("C", "I", 1, 200, TRUNCATED, None),
        ("C", "I", 2, 200, HTML, None),
        ("C", "I", 3, None, None, "Read timed out"),
        ("D", "I", 1, 200, MESSAGE, None),
        ("D", "I", 2, 500, None, None),
    ]
    responses = _responses(spark, rows)
    # a row landed twice changes nothing
    responses = responses.unionByName(responses.where("attempt = 2 AND area_code = 'A'"))
    areas, indicators = _dims(spark)
    got = api.ingest_api_responses(responses, areas, indicators).collect()
    assert sorted((r.area_code, r.year, r.value) for r in got) == [("A", 2020, 1.5), ("A", 2020, 1.5), ("A", 2021, None)]
    assert all(r.source == "api" and r.area_name == "Area A" and r.is_benchmark is False for r in got)
    failed = {r.area_code: r for r in api.failed_requests(responses, areas, indicators).collect()}
    assert set(failed) == {"C", "D"}
    assert failed["C"].error == "Read timed out" and failed["C"].attempts == 3
    assert failed["D"].error == "status code 500" and failed["D"].attempts == 2
    assert failed["C"].area_name is None


def test_landed_lines(spark):
    bom = "﻿"
    header = "area_code,area_name,is_benchmark,indicator_code,indicator_group,year,value"
    # Made-up export lines for the test, with quoting, carriage returns and broken rows.
    lines = [
        ("f1.csv", 1, bom + header + "\r"),
        ("f1.csv", 2, 'A,"Port ""North"", Upper",True,I,EVI,2020,1.5\r'),
        ("f1.csv", 3, "B, Spaced ,false,I,DRI,2021,\r"),
        ("f1.csv", 4, ""),
        ("f1.csv", 5, "C,Short,False,I,EVI"),
        ("f1.csv", 6, "C,Year,False,I,EVI,20x1,1"),
        ("f1.csv", 7, "C,Value,False,I,EVI,2021,abc"),
        ("f1.csv", 8, "C,Flag,Yes,I,EVI,2021,1"),
        ("f2_noheader.csv", 1, bom + "D,Dee,,I,EVI,2019,2e1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    with_header = {r.line_no: r for r in landed.read_landed_csv(df, True).collect()}
    assert set(with_header) == {2, 3}
    assert with_header[2].area_name == 'Port "North", Upper' and with_header[2].is_benchmark is True
    assert with_header[3].area_name == " Spaced " and with_header[3].value is None and with_header[3].year == 2021
    no_header = landed.read_landed_csv(df, False).collect()
    assert [(r.area_code, r.is_benchmark, r.value) for r in no_header] == [("D", None, 20.0)]
    reasons = {r.line_no: r.reason for r in landed.quarantine_landed_lines(df).collect()}
    assert reasons == {5: "field_count", 6: "bad_year", 7: "bad_value", 8: "bad_flag"}


def test_publish_commits_and_replaces_without_deleting(spark, scratch):
    first = store.publish(spark.createDataFrame([(1,)], "x int"), scratch, "t")
    assert store.read_committed(spark, scratch, "t").collect()[0].x == 1
    second = store.publish(spark.createDataFrame([(2,)], "x int"), scratch, "t")
    assert store.read_committed(spark, scratch, "t").collect()[0].x == 2
    assert spark.read.parquet(first).collect()[0].x == 1
    assert first != second
    assert store.committed_path(spark, scratch, "absent") is None


def test_export_reads_back_with_declared_and_inferred_types(spark, scratch):
    # Made-up rows for the test: names with commas, quotes, accents and blanks, and NULLs.
    rows = [
        ("A1", 'Port "North", Upper', True, "I.X", "EVI", 2020, 1.5),
        ("A2", "  Çepra  ", None, "I.X", None, 2021, None),
        ("A3", "", False, "I.Y", "DRI", 2022, 1e-7),
    ]
    df = spark.createDataFrame(rows, delimited.CORE_LONG_SCHEMA)
    for header in (True, False):
        path = delimited.write_delimited(df, scratch, f"t_{header}", header)
        back = delimited.read_delimited(spark, path, delimited.CORE_LONG_SCHEMA, header)
        # an empty name reads back as NULL, every other field unchanged
        expected = df.na.replace("", None, subset=["area_name"])
        assert delimited.differing_rows(back, expected) == 0
    inferred = delimited.read_csv_inferred(spark, store.committed_path(spark, scratch, "t_True"))
    assert dict(inferred.dtypes)["year"] == "int" and dict(inferred.dtypes)["value"] == "double"
    assert inferred.count() == 3


def test_unclosed_quotes_reach_to_the_end_of_the_line(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = [("f_noheader.csv", 1, '"A,n,True,I,EVI,2020,1'), ("f_noheader.csv", 2, 'A,n,True,I,EVI,2020,1"'), ("f_noheader.csv", 3, "A,n,True,I,EVI,2020,")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert {r.line_no: r.reason for r in landed.quarantine_landed_lines(df).collect()} == {1: "field_count", 2: "bad_value"}
    assert [r.line_no for r in landed.read_landed_csv(df, False).collect()] == [3]
    assert landed.read_landed_csv(df, True).count() == 0


def test_a_stopped_commit_loses_nothing(spark, scratch):
    first = store.publish(spark.range(3), scratch, "t", note="progress")
    # A stop while the next marker is being written leaves an unfinished draft.
    open(os.path.join(scratch, "t", "_draft-x"), "w").close()
    assert store.committed(spark, scratch, "t") == (first, "progress")
    # An empty marker can only be damage, never "no table yet".
    open(os.path.join(scratch, "t", f"{store.MARKER}000000002"), "w").close()
    with pytest.raises(ValueError):
        store.committed_path(spark, scratch, "t")


def test_empty_text_does_not_change_an_export(spark, scratch):
    df = spark.createDataFrame([("A", "", 1.5), ("B", None, None)], "area_code string, area_name string, value double")
    path = delimited.write_delimited(df, scratch, "t", False)
    back = delimited.read_delimited(spark, path, "area_code string, area_name string, value double", False)
    assert delimited.fingerprint(back) == delimited.fingerprint(df)
