"""CSV-text jobs against a plain-Python reading of the same lines."""

import os

import pytest

from starmart.plans import csv_loads
from starmart.sources.csv_text import field_count, parse_lines, records_by_name
from tests import csv_python
from tests.conftest import sf_dir


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_match_python_csv(spark, scale):
    d = sf_dir(scale)
    got = [tuple(r) for r in csv_loads.loan_csv_records(spark, d).collect()]
    good, _ = csv_python.records(os.path.join(d, "loan_csv_lines.parquet"))
    assert _sorted(got) == _sorted(good)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_malformed_rows_match_python_csv(spark, scale):
    d = sf_dir(scale)
    got = [tuple(r) for r in csv_loads.csv_malformed_rows(spark, d).collect()]
    _, bad = csv_python.records(os.path.join(d, "loan_csv_lines.parquet"))
    assert _sorted(got) == _sorted(bad)


def test_strict_mode_fails_on_malformed(spark, medium):
    if not csv_loads.csv_malformed_rows(spark, medium).count():
        pytest.skip("no over-long records at this scale")
    with pytest.raises(csv_loads.MalformedInput):
        csv_loads.csv_malformed_rows(spark, medium, strict=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inferred_types_match_python(spark, scale):
    d = sf_dir(scale)
    got = [tuple(r) for r in csv_loads.infer_column_types(spark, d).collect()]
    want = csv_python.inferred_types(os.path.join(d, "loan_csv_lines.parquet"))
    assert _sorted(got) == _sorted(want)


def test_inference_rules_on_built_columns(spark):
    # Values below are made up for the test; each column probes one labelling rule.
    header = "id,a,b,c,d,e,f,g,h"
    body = [
        "2020-01-01 10:00:00,2020-01-01,2020-01-01T10:00:00,1,1,1.5,True,NA,Dec-2015",
        "2020-01-02 11:00:00.5,2020-01-02 11:00:00,2020-13-45x,2,,2e3,false,,10.65%",
    ]
    lines = [("f.csv", 0, "note line"), ("f.csv", 1, header)] + [("f.csv", i + 2, t) for i, t in enumerate(body)]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    labels = {r["column_name"]: r["inferred_type"] for r in csv_loads.infer_types(parse_lines(df)).collect()}
    assert labels == {
        "id": "datetime64",
        "a": "date",
        "b": "date",
        "c": "integer",
        "d": "floating",
        "e": "floating",
        "f": "boolean",
        "g": "floating",
        "h": "string",
    }


def test_quoted_fields_span_lines_and_blank_lines_skip(spark):
    # Made-up delivery text: a quoted comma, an escaped quote, a field with a line break,
    # a blank line, a short record, a record with an extra field and a footer.
    lines = [
        "id,member_id,loan_amnt,desc",
        '1,10,100,"plain, with comma"',
        '2,20,200,"says ""hi"""',
        '3,30,300,"first line',
        "",
        'second line"',
        "",
        "4,40",
        "5,50,500,x,extra",
        "Export total funded 1500",
    ]
    df = spark.createDataFrame([("g.csv", i, t) for i, t in enumerate(lines)], "source_file string, line_no bigint, line string")
    parsed = parse_lines(df)
    from starmart.sources.csv_text import malformed_records

    recs = {r["line_no"]: r for r in records_by_name(parsed, ["id", "member_id", "loan_amnt", "desc"]).collect()}
    assert sorted(recs) == [1, 2, 3, 7, 9]
    assert recs[1]["desc"] == "plain, with comma"
    assert recs[2]["desc"] == 'says "hi"'
    assert recs[3]["desc"] == "first line\n\nsecond line"
    assert recs[7]["loan_amnt"] is None and recs[7]["member_id"] == "40"
    assert recs[9]["id"] == "Export total funded 1500" and recs[9]["member_id"] is None
    bad = [tuple(r) for r in malformed_records(parsed).collect()]
    assert bad == [("g.csv", 8, 5, 4)]


def test_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"x ""y"", z"',), ("",)], "t string")
    assert [r[0] for r in df.select(field_count(df.t)).collect()] == [3, 1, 1]


def test_file_contracts(spark, medium):
    rows = csv_loads.csv_input_contract(spark, medium).collect()
    good, _ = csv_python.records(os.path.join(medium, "loan_csv_lines.parquet"))
    per_file = {}
    for r in good:
        per_file[r[0]] = per_file.get(r[0], 0) + 1
    for r in rows:
        assert r["record_count"] == per_file.get(r["source_file"], 0)
        assert r["passed"] == (r["record_count"] > 0 and r["column_count"] > 0 and not r["missing_required"])


def test_typed_records_convert_strictly(spark, medium):
    from starmart.plans.csv_loads import conversion_failures

    typed = csv_loads.typed_loan_records(spark, medium)
    assert dict(typed.dtypes)["id"] == "bigint" and dict(typed.dtypes)["listed_d"] == "date"
    raw = csv_loads.loan_csv_records(spark, medium)
    failures = {r["column_name"]: r["failed_values"] for r in conversion_failures(raw).collect()}
    # Footer lines put text into id; those values fail conversion and become null.
    assert failures["id"] > 0
    assert typed.where("id IS NULL").count() >= failures["id"]


def test_csv_scan_reads_files_with_tokens_and_overflow(spark, scratch):
    import tempfile

    from starmart.sources.csv_files import csv_malformed_files, csv_scan

    folder = tempfile.mkdtemp(prefix="csvfiles-", dir=scratch)
    # Made-up delivery file: a quoted comma, escaped quotes, a missing-value token and an extra field.
    with open(os.path.join(folder, "d1.csv"), "w", encoding="utf-8") as fh:
        fh.write('loan_amnt,term,note\n100," 36 months","a, b"\nNA,"x ""y""",NONE\n300,z,w,extra\n')
    df = csv_scan(spark, folder)
    rows = sorted(df.select("loan_amnt", "term", "note", "has_extra_fields").collect(), key=lambda r: str(r[0]))
    assert [tuple(r) for r in rows] == [
        ("100", " 36 months", "a, b", False),
        ("300", "z", "w", True),
        (None, 'x "y"', "NONE", False),
    ]
    assert csv_malformed_files(df).count() == 1


def test_csv_scan_reads_each_file_by_its_own_header(spark, scratch):
    import os

    from starmart.sources.csv_files import csv_scan

    folder = os.path.join(scratch, "own headers")
    os.makedirs(folder)
    for name, text in {"a 1.csv": 'id,"x, y",z\n1,2,3\n', "b.csv": "z,id\n6,4\n9,7,8\n", "c.csv": 'id,"x, y",z\n10,11,12\n'}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    rows = csv_scan(spark, folder)
    assert rows.columns == ["source_file", "file_position", "id", "x, y", "z", "has_extra_fields"]
    found = sorted((r["id"], r["x, y"], r["z"], r["has_extra_fields"]) for r in rows.collect())
    assert found == [("1", "2", "3", False), ("10", "11", "12", False), ("4", None, "6", False), ("7", None, "9", True)]
    with open(os.path.join(folder, "d 1.csv"), "w") as file:
        file.write('z,"two\nlines",id\n15,14,13\n')
    rows = csv_scan(spark, folder, multiline=True)
    assert [(r["id"], r["two\nlines"], r["z"]) for r in rows.where("id = '13'").collect()] == [("13", "14", "15")]
    assert rows.count() == 5


def test_column_places_are_found_per_file(spark):
    # Made-up lines: b.csv has other columns in another order, one of them twice, and a short record.
    lines = [("a.csv", "id,term,grade"), ("a.csv", "1,36,A"), ("b.csv", "id,grade,grade"), ("b.csv", "2,B,C"), ("b.csv", "3"), ("b.csv", "4,NA,D")]
    df = spark.createDataFrame([(f, i, t) for i, (f, t) in enumerate(lines)], "source_file string, line_no bigint, line string")
    records = records_by_name(parse_lines(df), ["id", "grade", "term", "purpose"])
    got = _sorted(tuple(r)[2:] for r in records.collect())
    assert got == [("1", "A", "36", None), ("2", "B", None, None), ("3", None, None, None), ("4", None, None, None)]
    each_record = records._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "array_position" not in each_record


def test_refresh_parses_the_lines_once(spark, scratch, monkeypatch):
    from starmart.plans import refresh
    from starmart.sources.warehouse import Warehouse

    # Made-up deliveries: a repeated record, one without a status, one with too many fields, and one over two lines.
    header = "id,loan_amnt,funded_amnt,term,int_rate,installment,home_ownership,loan_status,issue_d,desc"
    loan = "1,1000,900, 36 months, 10%,30,RENT,Current,Dec-2015,"
    lines = [header, *[loan + "x"] * 5, loan.replace("Current", "") + "x", loan + "x,y", loan + '"x', 'y"']
    df = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(lines)], "source_file string, line_no bigint, line string")
    df.write.parquet(f"{scratch}/few_lines/loan_csv_lines.parquet")
    calls, parse = [], csv_loads.parse_lines
    monkeypatch.setattr(csv_loads, "parse_lines", lambda *args: calls.append(args) or parse(*args))
    warehouse = Warehouse(spark, f"{scratch}/few_lines_warehouse", "few_lines")
    fact = refresh.csv_star_refresh(spark, f"{scratch}/few_lines", warehouse).collect()
    assert [tuple(r) for r in fact] == [(None, 1000.0, 900.0, " 36 months", 0.1, 30.0, 0, 0, 0)] * 6
    assert warehouse.read("quarantined_csv_records").count() == 1
    assert len(calls) == 1
