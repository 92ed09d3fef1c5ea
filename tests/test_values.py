"""Value rules on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelbeat.functions import artist_initial, artist_key, artist_names, event_time, rating_value, tag_form, title_year
from reelbeat.functions.csvline import field_values, record_text
from reelbeat.sources.delimited import split_tokens


def _one_col(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_rating_value(spark):
    got = _one_col(spark, ["4.0", " 4.0", "3.5 ", "4.50", "4,5", "NaN", "five", "", None, "10", "-1", ".5", "Infinity"], rating_value)
    assert got == [4.0, 4.0, 3.5, 4.5, None, None, None, None, None, 10.0, -1.0, 0.5, None]


def test_event_time(spark):
    got = _one_col(
        spark,
        ["2015-02-28 10:00:00", "2015-02-30 10:00:00", "1100099243", "yesterday", "", None, "2015-2-28 10:00:00"],
        event_time,
    )
    utc = dt.timezone.utc
    assert got[0].replace(tzinfo=None) == dt.datetime(2015, 2, 28, 10, 0, 0)
    assert got[1] is None
    assert got[2].replace(tzinfo=None) == dt.datetime.fromtimestamp(1100099243, utc).replace(tzinfo=None)
    assert got[3:] == [None, None, None, None]


def test_title_year(spark):
    got = _one_col(
        spark,
        ["Salt Engine, The (1994)", "Slate Horizon (2010)  ", "Untitled Reel", "Range (2007-2009)", "After (1999) x", None],
        title_year,
    )
    assert got == ["1994", "2010", "", "", "", None]


def test_tag_form(spark):
    got = _one_col(spark, ["  Funny ", "FUNNY", "", "   ", None, "Ünïcode"], tag_form)
    assert got == ["funny", "funny", None, None, None, "ünïcode"]


def test_artist_rules(spark):
    rows = ["['Ana']", "['Bo', 'Ana']", '["X\'s Band"]', "[]", None, "['ßeta']"]
    assert _one_col(spark, rows, artist_names) == [["Ana"], ["Bo", "Ana"], ["X's Band"], [], None, ["ßeta"]]
    assert _one_col(spark, rows, artist_key) == ["ANA", "BO, ANA", "XS BAND", "", None, "SSETA"]
    assert _one_col(spark, rows, artist_initial) == ["A", "B", "X", None, None, "SS"]


def test_split_tokens_follows_line_splitting(spark):
    lines = ["a,b,,", "a,,b", ",,", "", "abc", "a,b\r"]
    got = _one_col(spark, lines, lambda c: split_tokens(c, ","))
    assert got == [["a", "b"], ["a", "", "b"], [], [""], ["abc"], ["a", "b\r"]]
    kept = _one_col(spark, ["a,b,,"], lambda c: split_tokens(c, ",", keep_trailing=True))
    assert kept == [["a", "b", "", ""]]


def test_csv_record_fields(spark):
    # Made-up delivery lines for the test.
    lines = ['a,"b, c",d', '"Say ""Hi"", Then Go",x', 'a,"open', 'x,y\r', "", 'a"b,c']
    got = _one_col(spark, lines, lambda c: field_values(record_text(c)))
    assert got == [["a", "b, c", "d"], ['Say "Hi", Then Go', "x"], None, ["x", "y"], [""], None]
