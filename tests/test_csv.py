"""CSV exports: Spark parsing agrees with Python's csv module and fails on bad files."""

from __future__ import annotations

import csv
import io

import pytest

from salesmart.plans.build import refresh_warehouse_from_files
from salesmart.plans.staging import stage_csv_rows
from salesmart.schemas import CSV_FIELDS, CSV_HEADER, SOURCE_FIELDS
from salesmart.sources.csv_lines import parse_csv_lines
from salesmart.sources.landing import read_order_line_csv
from salesmart.sources.storage import BuildStore
from tests.golden import GOLDEN_ROWS


def _python_parse(lines):
    out = []
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        fields = next(csv.reader(io.StringIO(text)))
        assert len(fields) == 18
        out.append((file_name, line_no, *[f if f != "" else None for f in fields]))
    return sorted(out)


def test_parse_matches_python_csv(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/csv_text.parquet")
    got = sorted(tuple(r) for r in parse_csv_lines(table).collect())
    want = _python_parse([tuple(r) for r in table.collect()])
    assert got == want


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_quoted_fields_and_line_ends(spark):
    # Made-up export lines for the test: a quoted comma, doubled quotes, an empty
    # postal code and a Windows line end.
    data = ["1", "O-1", "2016-01-03", "2016-01-05", "First Class", "C-1", "Ada", "Consumer", "US", "Alpha",
            "AA", "", "East", "P-1", "Furniture", "Chairs", 'Chair, 5" "wide"', "100.0"]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(data)
    rows = [("f.csv", 1, CSV_HEADER + "\r"), ("f.csv", 2, buffer.getvalue() + "\r")]
    parsed = parse_csv_lines(_lines(spark, rows)).first()
    assert parsed["product_name"] == 'Chair, 5" "wide"'
    assert parsed["postal_code"] is None
    assert parsed["sales"] == "100.0"


def test_wrong_header_fails(spark):
    rows = [("f.csv", 1, CSV_HEADER.replace("Sales", "Amount")), ("f.csv", 2, ",".join(["1"] * 18))]
    with pytest.raises(Exception, match="unexpected header"):
        parse_csv_lines(_lines(spark, rows)).collect()


def test_wrong_field_count_fails(spark):
    rows = [("f.csv", 1, CSV_HEADER), ("f.csv", 2, ",".join(["1"] * 17))]
    with pytest.raises(Exception, match="expected 18 fields"):
        parse_csv_lines(_lines(spark, rows)).collect()


def test_last_copy_in_file_order_wins(spark):
    base = ["7", "O-1", "2016-01-03", "2016-01-05", "First Class", "C-1", "Ada", "Consumer", "US", "Alpha",
            "AA", "05401", "East", "P-1", "Furniture", "Chairs", "Chair", "100.0"]
    later = base[:17] + ["120.0"]
    rows = [
        ("a.csv", 1, CSV_HEADER), ("a.csv", 2, ",".join(base)), ("a.csv", 3, ",".join(later)),
        ("b.csv", 1, CSV_HEADER), ("b.csv", 2, ",".join(base[:17] + ["130.0"])),
    ]
    staged = stage_csv_rows(parse_csv_lines(_lines(spark, rows))).collect()
    assert len(staged) == 1 and staged[0]["sales"] == 130.0


def test_csv_files_round_trip(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/csv_text.parquet")
    files = {}
    for r in table.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    for i, (_, lines) in enumerate(sorted(files.items())):
        (tmp_path / f"export-{i:03d}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    read = read_order_line_csv(spark, str(tmp_path))
    got = sorted(tuple(r[c] for c in CSV_FIELDS) for r in read.collect())
    want = sorted(tuple(r[c] for c in CSV_FIELDS) for r in parse_csv_lines(table).collect())
    assert got == want


def test_csv_file_with_a_wrong_header_fails(spark, tmp_path):
    # A made-up export whose last column is misnamed.
    header = CSV_HEADER.replace("Sales", "Amount")
    row = "1,O-1,2016-01-03,2016-01-05,First Class,C-1,Ada,Consumer,US,Alpha,AA,05401,East,P-1,Furniture,Chairs,Chair,100.0"
    (tmp_path / "bad.csv").write_text(header + "\n" + row + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_order_line_csv(spark, str(tmp_path)).collect()


def test_csv_file_with_a_short_line_fails(spark, tmp_path):
    short = "1,O-1,2016-01-03"
    (tmp_path / "short.csv").write_text(CSV_HEADER + "\n" + short + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_order_line_csv(spark, str(tmp_path)).collect()


def test_very_long_quoted_field(spark):
    # A made-up product name of 100,000 characters with commas and doubled quotes.
    name = 'a, ""b"" ' * 12_000
    fields = ["1"] * 16 + [f'"{name}"', "1.0"]
    rows = [("f.csv", 1, CSV_HEADER), ("f.csv", 2, ",".join(fields))]
    parsed = parse_csv_lines(_lines(spark, rows)).first()
    assert parsed[CSV_FIELDS[16]] == name.replace('""', '"')


def _export(rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return CSV_HEADER + "\n" + buffer.getvalue()


def test_a_folder_of_files_becomes_a_published_warehouse(spark, tmp_path):
    exports = tmp_path / "exports"
    (exports / "later").mkdir(parents=True)
    restated = list(GOLDEN_ROWS[2])
    restated[17] = "77.0"
    rows = [["" if value is None else value for value in row] for row in (*GOLDEN_ROWS, restated)]
    fields = [SOURCE_FIELDS.index(name.lower()) for name in CSV_FIELDS]
    rows = [[row[i] for i in fields] for row in rows]
    (exports / "a.csv").write_text(_export(rows[:4]), encoding="utf-8")
    (exports / "later" / "b.csv").write_text(_export(rows[4:]).replace("\n", "\r\n"), encoding="utf-8")
    store = BuildStore(spark, str(tmp_path / "warehouse"))
    report = refresh_warehouse_from_files(store, str(exports)).collect()
    assert {row.complete for row in report} == {True}
    staging = store.read(store.latest_published(), "staging")
    assert staging.count() == len({row[0] for row in GOLDEN_ROWS})
    assert staging.where(f"row_id = {GOLDEN_ROWS[2][0]}").first()["sales"] == 77.0


def test_the_last_copy_wins_in_a_file_read_by_many_tasks(spark, tmp_path):
    """Made-up copies of fifty lines, cut into several files in a second run."""
    base = ["", "O-1", "2016-01-03", "2016-01-05", "First Class", "C-1", "Ada", "Consumer", "US", "Alpha", "AA", "05401", "East",
            "P-1", "Furniture", "Chairs", "Chair"]
    rows = [[str(i * 7 % 50), *base[1:], f"{i}.0"] for i in range(3000)]
    whole, cut = tmp_path / "whole", tmp_path / "cut"
    whole.mkdir(), cut.mkdir()
    (whole / "x.csv").write_text(_export(rows), encoding="utf-8")
    for i in range(3):
        (cut / f"x{i}.csv").write_text(_export(rows[i * 1000 : (i + 1) * 1000]), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_order_line_csv(spark, str(whole))
        assert read.rdd.getNumPartitions() > 10
        found = [sorted(stage_csv_rows(read_order_line_csv(spark, str(folder))).select("row_id", "sales").collect()) for folder in (whole, cut)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] == sorted((int(row[0]), float(row[17])) for row in rows[-50:])
