"""Text readers: quarantine of malformed lines and exact round trips, on files written here."""

import os
import time

import pytest

from mlyard.sources import text


def write(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_song_lines_quarantine_and_round_trip(spark, tmp_path):
    good = "2001," + ",".join(str(float(i) / 7) for i in range(90)) + ",42"
    sci = "1965," + ",".join(["1.0E10"] * 90) + ",7"
    lines = [good, good, sci, "1999,1.0,2.0,3", "x," + ",".join(["1"] * 90) + ",5",
             "2001," + ",".join(["1.0"] * 89) + ",,9", "2001," + ",".join(["abc"] * 90) + ",9"]
    parsed = text.read_song_lines(spark, write(str(tmp_path / "songs"), lines))
    rows = parsed.rows.collect()
    assert len(rows) == 3 and parsed.quarantine.count() == 4
    first = [r for r in rows if r["song_id"] == 42][0]
    assert first["year"] == 2001 and first["features"] == [float(i) / 7 for i in range(90)]
    assert [r for r in rows if r["song_id"] == 7][0]["features"][0] == 1.0e10


def test_census_lines_infer_types_and_keep_markers(spark, tmp_path):
    # Census-like lines made up for the test, with markers, padding and an empty field.
    lines = ["39, State-gov, 77516, ?, NA, b , 10000000000", "", "50, , 83311, x, y, Mëxico, 2"]
    df = text.read_census_lines(spark, write(str(tmp_path / "census"), lines), ["a", "b", "c", "d", "e", "f", "g"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "int", "string", "string",
                                                                      "string", "bigint"]
    rows = df.orderBy("a").collect()
    assert len(rows) == 2
    assert rows[0]["d"] == "?" and rows[0]["e"] == "NA" and rows[0]["f"] == "b "
    assert rows[1]["b"] is None and rows[1]["f"] == "Mëxico" and rows[1]["g"] == 2


def test_sparse_lines(spark, tmp_path):
    lines = ["1 1:3 3:4", "-1 5:1", "1", "1 2:", "1 3:1 2:1", "1 0:2", "1 6:1", "x 1:1", "1  1:3"]
    parsed = text.read_sparse_lines(spark, write(str(tmp_path / "sparse"), lines), width=5)
    rows = sorted(parsed.rows.collect(), key=lambda r: (r["label"], r["indices"]))
    assert [(r["label"], r["size"], r["indices"], r["values"]) for r in rows] == [
        (-1.0, 5, [4], [1.0]), (1.0, 5, [], []), (1.0, 5, [0, 2], [3.0, 4.0])]
    assert parsed.quarantine.count() == 6


def test_sparse_reader_reads_a_folder(spark, tmp_path):
    folder = tmp_path / "many"
    write(str(folder), ["1 1:1"])
    with open(folder / "part-1.txt", "w") as f:
        f.write("-1 2:2\n")
    assert text.read_sparse_lines(spark, str(folder), width=5).rows.count() == 2


@pytest.mark.parametrize("bad", ["1 1:1 1:2", "1 1:a"])
def test_sparse_malformed_pairs(spark, tmp_path, bad):
    assert text.read_sparse_lines(spark, write(str(tmp_path / "bad"), [bad]), width=5).rows.count() == 0


def test_time_for_long_sparse_lines_does_not_grow_with_the_square_of_their_length(spark, tmp_path):
    line = "1.0 " + " ".join(f"{i}:0.5" for i in range(1, 4001))
    (tmp_path / "long.txt").write_text(f"{line}\n" * 16)
    began = time.monotonic()
    rows = text.read_sparse_lines(spark, str(tmp_path)).rows.collect()
    assert len(rows) == 16 and all(r["indices"] == list(range(4000)) for r in rows)
    assert time.monotonic() - began < 60
