"""Approximate statistics within their error bounds; text normalisation against Python."""

import math
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq

from starmart.plans import checks, listings, risk_model
from tests.oracle import run_sql


def test_approx_column_cardinality_within_ten_percent(spark, medium):
    exact = {r[0]: r[1] for r in run_sql(medium, checks.DISTINCT_VALUE_COUNTS_SQL)[1]}
    for r in checks.approx_column_cardinality(spark, medium).collect():
        want = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - want) <= 0.1 * want, (r, want)


def test_approx_quantiles_rank_error(spark, medium):
    amounts = defaultdict(list)
    for row in pq.read_table(f"{medium}/loan_listings.parquet", columns=["grade", "loan_amnt"]).to_pylist():
        x = row["loan_amnt"]
        if x is not None and not math.isnan(x):
            amounts[row["grade"]].append(x)
    for r in listings.approx_amount_quantiles(spark, medium).collect():
        values = sorted(amounts[r["grade"]])
        n = len(values)
        assert r["row_count"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = r[col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["grade"], col)


def test_approx_monthly_borrowers_within_five_percent(spark, medium):
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb.sql(
            f"""SELECT make_date(CAST(substr(issue_d, 5, 4) AS INTEGER),
                   list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                 lower(substr(issue_d, 1, 3))), 1) AS m, count(*), count(DISTINCT member_id)
                FROM '{medium}/loan_listings.parquet' WHERE regexp_matches(issue_d, '^[A-Za-z]{{3}}-[0-9]{{4}}$')
                GROUP BY 1"""
        ).fetchall()
    }
    for r in listings.approx_monthly_distinct_borrowers(spark, medium).collect():
        records, borrowers = exact[r["issue_month"]]
        assert r["loan_records"] == records
        assert abs(r["approx_borrowers"] - borrowers) <= 0.05 * borrowers


def _latest(path):
    rows = pq.read_table(path).to_pylist()
    best = {}
    for r in rows:
        k = (r["source_file"], r["line_no"])
        if r["id"] not in best or k > (best[r["id"]]["source_file"], best[r["id"]]["line_no"]):
            best[r["id"]] = r
    return rows, list(best.values())


def test_text_value_variants_match_python(spark, medium):
    rows, _ = _latest(f"{medium}/loan_listings.parquet")
    want = set()
    for col in listings.VARIANT_COLUMNS:
        counts = Counter(r[col] for r in rows if r[col] is not None)
        groups = defaultdict(list)
        for raw in counts:
            groups[raw.strip().casefold()].append(raw)
        for norm, raws in groups.items():
            if len(raws) > 1:
                want |= {(col, norm, raw, counts[raw]) for raw in raws}
    got = {tuple(r) for r in listings.text_value_variants(spark, medium).collect()}
    assert got == want


def test_top_emp_titles_match_python(spark, medium):
    import re

    _, latest = _latest(f"{medium}/loan_listings.parquet")
    counts, variants = Counter(), defaultdict(set)
    for r in latest:
        t = r["emp_title"]
        if t is None:
            continue
        norm = re.sub(r"\s+", " ", t.strip()).casefold()
        counts[norm] += 1
        variants[norm].add(t)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(i + 1, n, c, len(variants[n])) for i, (n, c) in enumerate(ranked)]
    got = [tuple(r) for r in listings.top_emp_titles(spark, medium).orderBy("rank").collect()]
    assert got == want


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_default_risk_model_scores_held_out_loans(spark, medium):
    scored = risk_model.default_risk_model(spark, medium).collect()
    assert scored and all(r["id"] % 5 == 0 for r in scored)
    assert all(0.0 <= r["default_probability"] <= 1.0 for r in scored)
    assert {r["label"] for r in scored} <= {0, 1}
    auc = _auc([(r["default_probability"], r["label"]) for r in scored])
    assert auc > 0.55, auc
