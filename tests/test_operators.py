"""Operators on small inputs built here, with odd rows; and plan shape checks."""

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import loans
from starmart.functions.calendar import calendar_columns
from starmart.functions.text import formatted_date_strict, month_year_date, percent_fraction
from starmart.operators.clean import parse_fields, plan_pruning
from starmart.operators.keys import first_appearance_ids, sequence_ids, with_previous
from starmart.plans.reports import loan_summary_of, monthly_trends_of
from starmart.plans.star_build import clean_loans, full_star, lean_star

# Made-up loans: seven rows in file order; row 5 lacks a rate and row 7 is a short record.
GOLDEN = [
    ("a.csv", 1, 10000.0, 10000.0, " 36 months", " 10.00%", 320.0, "RENT", "Current", "Mar-2016", "Individual", None),
    ("a.csv", 2, 20000.0, 15000.0, " 60 months", " 15.00%", 480.0, "MORTGAGE", "Fully Paid", "Jan-2016", "Individual", 'says "hi", twice'),
    ("a.csv", 3, 6000.0, 6000.0, " 36 months", " 20.00%", 220.0, "RENT", "Current", "Mar-2016", "Joint App", None),
    ("a.csv", 4, 8000.0, 8000.0, " 36 months", " 12.00%", 260.0, "OWN", "Charged Off", "Apr-2016", "Individual", None),
    ("a.csv", 5, 5000.0, 5000.0, " 36 months", None, 170.0, "ANY", "Current", "Apr-2016", "Individual", None),
    ("a.csv", 6, 12000.0, 12000.0, " 60 months", " 8.00%", 240.0, "MORTGAGE", "Unreviewed", "Apr-2016", "Individual", None),
    ("a.csv", 7, 7000.0, 7000.0, None, None, None, None, None, None, None, None),
]
SCHEMA = (
    "source_file string, line_no bigint, loan_amnt double, funded_amnt double, term string, int_rate string, "
    "installment double, home_ownership string, loan_status string, issue_d string, application_type string, note string"
)
STATUS = [("Current", "x", "ACTIVE", True), ("Fully Paid", "x", "CLOSED", True), ("Charged Off", "x", "DEFAULT", False)]
OWNERSHIP = [("RENT", "Rents"), ("MORTGAGE", "Mortgage"), ("OWN", "Owns")]


def _golden_star(spark):
    raw = spark.createDataFrame(GOLDEN, SCHEMA)
    spec = loans.RefreshSpec(max_null_count=None)
    clean = clean_loans(raw, spec)
    return clean, lean_star(clean, spec)


def test_golden_pruning_and_ids(spark):
    clean, star = _golden_star(spark)
    assert "note" not in clean.kept and "int_rate" in clean.kept
    assert clean.clean_row_count == 5
    own = {r[0]: r[1] for r in star.ownership_dim.collect()}
    assert own == {"RENT": 0, "MORTGAGE": 1, "OWN": 2}
    status = {r[0]: r[1] for r in star.status_dim.collect()}
    assert status == {"Current": 0, "Fully Paid": 1, "Charged Off": 2, "Unreviewed": 3}
    dates = {r["issue_d"]: r["issue_d_id"] for r in star.date_dim.collect()}
    assert dates == {datetime.date(2016, 3, 1): 0, datetime.date(2016, 1, 1): 1, datetime.date(2016, 4, 1): 2}
    assert star.fact.where("term = ' 36 months'").count() == 3


def test_golden_monthly_trends(spark):
    _, star = _golden_star(spark)
    status = spark.createDataFrame(STATUS, "loan_status string, loan_status_desc string, status_category string, is_performing boolean")
    rows = {(r["year"], r["month"]): r for r in monthly_trends_of(star, status).collect()}
    jan, mar, apr = rows[(2016, 1)], rows[(2016, 3)], rows[(2016, 4)]
    assert (jan["fiscal_year"], jan["fiscal_quarter"], jan["loan_count_change"]) == (2015, 4, None)
    assert (mar["loan_count"], mar["loan_count_change"], mar["total_volume"], mar["volume_change"]) == (2, 1, 16000.0, -4000.0)
    assert abs(mar["avg_rate"] - 0.15) < 1e-12 and abs(mar["rate_change"]) < 1e-12
    assert (apr["fiscal_year"], apr["fiscal_quarter"], apr["loan_count_change"], apr["volume_change"]) == (2016, 1, 0, 4000.0)
    assert abs(apr["rate_change"] + 0.05) < 1e-12
    assert (apr["performing_loans"], apr["non_performing_loans"], apr["performing_rate"]) == (0, 1, 0.0)


def test_golden_loan_summary(spark):
    _, star = _golden_star(spark)
    status = spark.createDataFrame(STATUS, "loan_status string, loan_status_desc string, status_category string, is_performing boolean")
    codes = spark.createDataFrame(OWNERSHIP, "home_ownership string, home_ownership_desc string")
    rows = loan_summary_of(full_star(star, status, codes)).collect()
    assert len(rows) == 4
    assert abs(sum(r["loan_percentage"] for r in rows) - 1.0) < 1e-12
    rc = [r for r in rows if r["home_ownership"] == "RENT"][0]
    assert rc["loan_percentage"] == 0.4 and abs(rc["stddev_loan_amount"] - 2828.4271247) < 1e-6
    assert all(r["stddev_loan_amount"] is None for r in rows if r["home_ownership"] != "RENT")


def test_calendar_edge_dates(spark):
    days = [
        (datetime.date(2016, 1, 1), "Friday", 1, 1, 0, 0, 0, 0, 2015, 4),
        (datetime.date(2016, 1, 2), "Saturday", 2, 1, 1, 0, 0, 0, 2015, 4),
        (datetime.date(2016, 1, 3), "Sunday", 3, 2, 1, 0, 0, 0, 2015, 4),
        (datetime.date(2016, 2, 29), "Monday", 60, 10, 0, 1, 0, 0, 2015, 4),
        (datetime.date(2016, 3, 31), "Thursday", 91, 14, 0, 1, 1, 0, 2015, 4),
        (datetime.date(2016, 4, 1), "Friday", 92, 14, 0, 0, 0, 0, 2016, 1),
        (datetime.date(2000, 12, 31), "Sunday", 366, 54, 1, 1, 1, 1, 2000, 3),
    ]
    df = spark.createDataFrame([(d[0],) for d in days], "d date").select("d", *[c.alias(n) for n, c in calendar_columns("d").items()])
    got = {r["d"]: r for r in df.collect()}
    for d, name, doy, week, wkend, me, qe, ye, fy, fq in days:
        r = got[d]
        assert (r["day_name"], r["day_of_year"], r["week_of_year"], r["is_weekend"]) == (name, doy, week, wkend)
        assert (r["is_month_end"], r["is_quarter_end"], r["is_year_end"], r["fiscal_year"], r["fiscal_quarter"]) == (me, qe, ye, fy, fq)


def test_text_parsing_odd_values(spark):
    rows = [("Dec-2015", " 10.65%"), ("DEC-2015", "10.65%%"), ("dec-2015", "\t7%"), ("Dec-15", "abc"), ("Foo-2015", None), (None, "1e1%")]
    df = spark.createDataFrame(rows, "m string, p string").select(month_year_date("m").alias("d"), percent_fraction("p").alias("r"))
    got = [tuple(r) for r in df.collect()]
    dec = datetime.date(2015, 12, 1)
    assert [g[0] for g in got] == [dec, dec, dec, None, None, None]
    assert [g[1] for g in got][:3] == [0.1065, 0.1065, 0.07] and got[3][1] is None and got[4][1] is None
    assert abs(got[5][1] - 0.1) < 1e-12


def test_pruning_thresholds(spark):
    # 10 rows: 3 nulls (30%, kept by percent), 4 nulls (dropped), NaN counted as null.
    rows = [(i, None if i < 3 else "x", None if i < 4 else "y", float("nan") if i < 4 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, a string, b string, c double")
    plan = plan_pruning(df, 30.0, 26)
    assert plan.kept() == ["k", "a"]
    assert plan.null_count["c"] == 4
    assert plan_pruning(df, 100.0, 3).kept() == ["k", "a"]


def test_sequence_ids_split_a_hot_key(spark):
    # One order key repeated for a third of the rows must still number densely.
    rows = [("f", 1 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, v bigint")
    out = sequence_ids(df, ["source_file", "line_no"], "seq", start=1, num_partitions=6)
    got = out.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    assert tuple(got) == (1, 3000, 3000)
    w = Window.orderBy("line_no")
    ranked = out.withColumn("r", F.rank().over(w))
    assert ranked.where(F.col("seq") < F.col("r")).count() == 0
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1


def test_first_appearance_ids_and_previous_row(spark):
    rows = [("b", 3), ("a", 1), ("b", 2), ("c", 5), ("a", 4)]
    df = spark.createDataFrame(rows, "v string, pos bigint")
    ids = {r[0]: r[1] for r in first_appearance_ids(df, "v", ["pos"], "id").collect()}
    assert ids == {"a": 0, "b": 1, "c": 2}
    prev = with_previous(df, ["v"], ["pos"], ["pos"]).collect()
    got = {(r["v"], r["pos"]): r["prev_pos"] for r in prev}
    assert got == {("a", 1): None, ("a", 4): 1, ("b", 2): None, ("b", 3): 2, ("c", 5): None}


def test_first_appearances_are_found_without_sorting_all_rows(spark):
    rows = [("b", 3), ("a", 1), ("c", 2), ("b", None), ("a", 1), (None, 0)]
    df = spark.createDataFrame(rows, "v string, pos bigint")
    ids = first_appearance_ids(df, "v", ["pos"], "id")
    assert {r[0]: r[1] for r in ids.collect()} == {"b": 0, "a": 1, "c": 2}
    assert "SortAggregate" not in ids._jdf.queryExecution().toString()


def test_texts_are_parsed_once(spark):
    rows = [("Dec-2015", "NaN%"), (None, "1d"), ("Jan-2016", "% %"), ("Jan-2016", ""), ("Jan-2016", "\n-.5e1 ")]
    df = spark.createDataFrame(rows, "m string, p string")
    parsed = df.select(formatted_date_strict("m", "m").alias("d"), percent_fraction("p").alias("r"))
    assert [r["r"] for r in parsed.collect()] == [None, None, None, None, -0.05]
    assert [r["d"] is None for r in parsed.collect()] == [False, True, False, False, False]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("make_date"), plan.count("regexp_replace")) == (1, 2)


def test_star_plans_stay_in_the_jvm(spark, small):
    from starmart.plans import reports

    plan = reports.monthly_trends(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_each_text_column_has_its_own_form(spark):
    rows = [("Dec-2015", "31/01/2016", " 10.5%", "250bp", 7), ("dec-2016", "2016-01-31", "x", None, 8)]
    df = spark.createDataFrame(rows, "issued string, paid string, rate string, spread string, n int")
    dates = {"issued": "MMM-yyyy", "paid": "dd/MM/yyyy", "absent": "yyyy"}
    numbers = {"rate": ("%", 100.0), "spread": ("bp", 10_000.0), "n": ("%", 100.0)}
    first, second = (tuple(r) for r in parse_fields(df, dates, numbers, strict=False).collect())
    assert first == (datetime.date(2015, 12, 1), datetime.date(2016, 1, 31), 0.105, 0.025, 7)
    assert second == (datetime.date(2016, 12, 1), None, None, None, 8)
    with pytest.raises(Exception, match="unparsable paid value: 2016-01-31"):
        parse_fields(df, dates, numbers).collect()


def test_sample_is_the_start_of_the_star_join(spark, scratch, monkeypatch):
    from starmart.plans import reports, star_build

    source = f"{scratch}/repeated_loans"
    # Each made-up loan comes twice, one status lacks attributes, and another has them twice.
    spark.createDataFrame(GOLDEN + GOLDEN, SCHEMA).write.parquet(f"{source}/loan_listings.parquet")
    statuses = [("Current", "Being repaid", "Open", True), ("Fully Paid", "Repaid", "Closed", True), ("Fully Paid", "Repaid", "Closed", True)]
    attributes = spark.createDataFrame(statuses, "loan_status string, loan_status_desc string, status_category string, is_performing boolean")
    attributes.write.parquet(f"{source}/status_attributes.parquet")
    spark.createDataFrame([("RENT", "Rents")], "home_ownership string, home_ownership_desc string").write.parquet(f"{source}/ownership_codes.parquet")

    numbered, number = [], star_build.fact_identity
    monkeypatch.setattr(star_build, "fact_identity", lambda df, *args: numbered.append(df.columns) or number(df, *args))
    columns = ["loan_fact_id", "loan_amnt", "home_ownership", "loan_status", "issue_d"]
    joined = reports.star_join_rows(spark, source).select(*columns).orderBy("loan_fact_id").collect()
    for n in (5, 100):
        assert reports.sample_star(spark, source, n).collect() == joined[:n]
    assert len(joined) == 12
    assert all(set(c) == {"_ord", *loans.REQUIRED_FIELDS} for c in numbered)
