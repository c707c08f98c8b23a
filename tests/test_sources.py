"""Readers on small files the tests write themselves (invented rows)."""

import pytest

from lodestar.plans.loaders import BOX_SCORE_SCHEMA, box_scores, click_log
from lodestar.sources import delimited as dl
from lodestar.sources.fixed_width import read_fixed_width


def test_decimal_comma_and_sentinel(spark, tmp_path):
    path = tmp_path / "air.csv"
    # Invented readings in the sensor export layout.
    path.write_text("Date;Time;CO(GT)\n10/03/2031;18.00.00;2,6\n10/03/2031;19.00.00;NaN\n"
                    "10/03/2031;20.00.00;-200\n10/03/2031;21.00.00;abc\n")
    df = dl.read_decimal_comma(spark, str(path), ["Date", "Time", "CO(GT)"], ["CO(GT)"])
    assert [r["CO(GT)"] for r in df.collect()] == [2.6, None, -200.0, None]


def test_delimited_and_json_pairs(spark, tmp_path):
    (tmp_path / "u.txt").write_text("2031>4>1>SEA>BOS>ump1\n2031>4>2>NYA>TOR>ump2\n")
    df = dl.read_delimited(spark, str(tmp_path / "u.txt"), ">", ["y", "m", "d", "home", "away", "hp"])
    assert df.columns == ["y", "m", "d", "home", "away", "hp"] and df.count() == 2
    pairs = dl.json_pairs(spark.createDataFrame([(1, '{"k": 69, "j": "x"}')], "id long, props string"),
                          "props", ["id"])
    assert sorted((r.key, r.value) for r in pairs.collect()) == [("j", "x"), ("k", "69")]


def test_text_with_file_names(spark, tmp_path):
    (tmp_path / "chap1.txt").write_text("one two\nthree\n")
    (tmp_path / "chap2.txt").write_text("four\n")
    lines = dl.read_text(spark, str(tmp_path / "*.txt"))
    assert sorted((r.file_name, r.value) for r in lines.collect()) == [
        ("chap1.txt", "one two"), ("chap1.txt", "three"), ("chap2.txt", "four")]
    whole = dl.read_text(spark, str(tmp_path / "*.txt"), whole_file=True)
    assert whole.count() == 2


def test_fixed_width_inferred_and_given(spark, tmp_path):
    path = tmp_path / "fw.txt"
    # Invented records; the second column is blank (NULL) on one row.
    path.write_text("ab   12 x\nabcd    yy\na    3  z\n")
    inferred = read_fixed_width(spark, str(path), schema="name string, n int, tag string")
    rows = sorted(tuple(r) for r in inferred.collect())
    assert rows == [("a", 3, "z"), ("ab", 12, "x"), ("abcd", None, "yy")]
    given = read_fixed_width(spark, str(path), schema="name string, n int, tag string",
                             spans=[(1, 5), (6, 3), (9, 2)])
    assert sorted(tuple(r) for r in given.collect()) == rows


def test_fixed_width_columns_far_to_the_right(spark):
    from lodestar.sources.fixed_width import infer_spans
    lines = spark.createDataFrame([("ab" + " " * 1500 + "cd  e",), ("a" + " " * 1501 + "c   ef",)], "value string")
    assert infer_spans(lines) == [(1, 1502), (1503, 4), (1507, 2)]


def test_malformed_box_scores_stop_the_load(spark, tmp_path):
    # Invented games; one line of the second file has a word for a score.
    names = [c.split()[0] for c in BOX_SCORE_SCHEMA.split(", ")]
    game = lambda i, last: ",".join([str(i), "2031", "1", "Sun", "SEA", "BOS", *["7"] * 15, last])
    (tmp_path / "good.csv").write_text("\n".join([",".join(names), game(1, "2"), game(1, "2"), game(2, "")]) + "\n")
    assert sorted((r.game_id, r.a_turnovers) for r in box_scores(spark, str(tmp_path)).collect()) == [(1, 2), (2, None)]
    (tmp_path / "bad.csv").write_text("\n".join([",".join(names), game(3, "two")]) + "\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|FAILED_READ"):
        box_scores(spark, str(tmp_path)).collect()


def test_click_log_keeps_each_click_once(spark, tmp_path):
    # Invented clicks.
    (tmp_path / "clicks.json").write_text(
        '{"click_id": 1, "ad_id": 5, "click_ts": "2031-06-01 10:00:00.25", "device": "Mobile ", "received_ts": "2031-06-01 10:00:01"}\n' * 2
        + '{"click_id": 2, "click_ts": "2031-06-01 11:00:00", "device": "unknown", "received_ts": "2031-06-01 11:00:01"}\n')
    rows = sorted(click_log(spark, str(tmp_path)).collect())
    assert [(r.click_id, r.ad_id, r.device) for r in rows] == [(1, 5, "mobile"), (2, None, None)]
    assert rows[0].click_ts.microsecond == 250_000
