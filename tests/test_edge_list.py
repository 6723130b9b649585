"""Edge-list text: parsing rules and reading files from a folder."""

import os

import pytest
from pyspark.errors import PySparkException

from graphshard.sources.edge_list import parse_edge_lines, read_edge_list

LINES = {  # line -> (src, dst, name, cnt, error)
    "1,2,alice,3": (1, 2, "alice", 3, None),
    "1,2,a,": (1, 2, "a", 0, None),
    "1,2,a,3,extra": (1, 2, "a", 3, None),
    "-1,2,neg,7": (-1, 2, "neg", 7, None),
    "5,1,,18446744073709551615": (5, 1, "", -1, None),
    "1,2,a,+7": (1, 2, "a", 7, None),
    "1,2,a,007": (1, 2, "a", 7, None),
    "": (None, None, None, None, "short_line"),
    "1,2": (None, None, None, None, "short_line"),
    "1,2,a": (None, None, None, None, "short_line"),
    "1;2;a;3": (None, None, None, None, "short_line"),
    "x,2,a,3": (None, None, None, None, "bad_src"),
    " 1,2,a,3": (None, None, None, None, "bad_src"),
    "18446744073709551615,2,a,3": (None, None, None, None, "bad_src"),
    "1,2 ,a,3": (None, None, None, None, "bad_dst"),
    "1,2,a,1.5": (None, None, None, None, "bad_cnt"),
    '1,2,"a,b",3': (None, None, None, None, "bad_cnt"),
    "1,2,a,3\r": (None, None, None, None, "bad_cnt"),
}


def test_parse_rules(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r.line: (r.src, r.dst, r.name, r.cnt, r.error) for r in parse_edge_lines(df).collect()}
    assert got == LINES


def test_read_folder_keeps_carriage_returns_and_fails_on_bad_lines(spark, scratch):
    folder = os.path.join(scratch, "edges")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("1,2,x,3\n4,5,y,6\r\n")
    flagged = read_edge_list(spark, folder, on_error="flag").collect()
    assert sorted((str(r.src), str(r.error)) for r in flagged) == [("1", "None"), ("None", "bad_cnt")]
    assert all(r.file_name.endswith("a.csv") for r in flagged)
    with pytest.raises(PySparkException):
        read_edge_list(spark, folder).collect()
