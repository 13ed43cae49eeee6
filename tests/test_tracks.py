"""Wide tab-separated track lines: width, fields and bad-id policy."""

from __future__ import annotations

import pytest

from linework.operators import records
from tests.conftest import lines_df


def _line(width: int, artist_id: str, name: str = "Name") -> str:
    fields = [""] * width
    fields[2] = artist_id
    if width > 13:
        fields[13] = name
    return "\t".join(fields)


def test_width_counts_empty_fields(spark):
    df = lines_df(spark, [_line(51, "1"), _line(52, "2"), _line(53, "3")])
    assert sorted(r["seq"] for r in records.tsv_width_filter(df).collect()) == [2, 3]


def test_field_extract_rules(spark):
    df = lines_df(spark, [_line(52, "7", " Padded "), _line(52, " 7"), _line(52, "AR12"), _line(52, "2147483648")])
    got = [(r["artist_id"], r["artist_name"]) for r in records.tsv_fields(df).orderBy("seq").collect()]
    assert got == [(7, " Padded "), (None, "Name"), (None, "Name"), (None, "Name")]


def test_bad_id_policy(spark):
    ok = lines_df(spark, [_line(52, "1"), _line(40, "bad")])
    assert records.wide_tracks(ok).count() == 1
    bad = lines_df(spark, [_line(52, "1"), _line(52, "x1")])
    with pytest.raises(Exception, match="rejected record"):
        records.wide_tracks(bad).collect()
    assert records.wide_tracks(bad, on_error="drop").count() == 1
    assert [r["artist_field"] for r in records.tsv_bad_ids(bad).collect()] == ["x1"]
