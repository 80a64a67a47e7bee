"""Property checks of file-order numbering on random inputs with heavy key repetition."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.keys import file_order_key, first_appearance_ids, sequence_ids

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a.csv", "b.csv", "c.csv"]), st.integers(min_value=0, max_value=6)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_sequence_ids_are_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "source_file string, line_no bigint")
    out = [(r["source_file"], r["line_no"], r["seq"]) for r in sequence_ids(df, ["source_file", "line_no"], "seq", 1, parts).collect()]
    assert sorted(s for _, _, s in out) == list(range(1, len(rows) + 1))
    by_seq = [k[:2] for k in sorted(out, key=lambda t: t[2])]
    assert by_seq == sorted(by_seq)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_first_appearance_over_file_order_key(spark, rows):
    data = [(f, n, f"v{(n * 7 + len(f)) % 4}") for f, n in rows]
    df = spark.createDataFrame(data, "source_file string, line_no bigint, v string")
    keyed = file_order_key(df, "source_file", "line_no")
    ids = {r["v"]: r["id"] for r in first_appearance_ids(keyed, "v", ["_ord"], "id").collect()}
    firsts = {}
    for f, n, v in sorted(data):
        firsts.setdefault(v, (f, n))
    expected = {v: i for i, v in enumerate(sorted(firsts, key=lambda v: firsts[v]))}
    assert ids == expected
