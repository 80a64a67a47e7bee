"""Toxicity, language, personal data and page text: held-out accuracy, and odd rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import language_id, page_text, personal_data, toxicity
from starmart.llm.batches import held_out
from starmart.llm.boosting import fit_trees


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_toxicity_on_held_out_labels(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, larger).join(labels, "doc_id").where("held_out and toxic is not null").toPandas()
    toxic, clean = rows[rows.toxic == 1], rows[rows.toxic == 0]
    assert (clean.predicted == 0).mean() > 0.99
    assert (toxic.predicted == 1).mean() > 0.7
    assert rows.score.between(0, 1).all()


def test_toxicity_odd_rows(spark):
    # Made up for the test: a toxic word, nulls, a repeated row, and a column named like a result.
    docs = spark.createDataFrame([(i, "you idiot " * 3 if i % 2 else "fine words here", 0.5) for i in range(200)] + [(None, None, None), (1, "", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("text like '%idiot%'").count() == 0
    assert kept.where("text like 'fine%'").count() == 100
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_score(F.col("text"), none).alias("s")).agg(F.max("s")).first()[0] == 0
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_languages_on_held_out_rows(spark, medium):
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, medium).join(truth, "doc_id").where("held_out and lang is not null")
    assert rows.where("lang = lang_pred").count() >= 0.97 * rows.count()


def test_code_lengths_follow_from_counts(spark):
    rows = spark.createDataFrame([(1, "aaaa", "x"), (2, "abab", "y")], "doc_id int, text string, lang string")
    model = language_id.fit_languages(rows)
    bits = language_id.code_lengths(["aaaa", "abab", "~~"], model)
    assert bits[0].argmin() == 0 and bits[1].argmin() == 1
    assert bits[2, 0] >= 16  # bytes never seen cost eight bits and the escapes
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language_id.language_of(F.col("text"), model)).collect()} == {("und", 0.0)}
    for unlabelled in (rows.limit(0), rows.withColumn("lang", F.lit(None).cast("string"))):
        untrained = language_id.fit_languages(unlabelled)
        assert {tuple(r[0]) for r in rows.select(language_id.language_of(F.col("text"), untrained)).collect()} == {("und", 0.0)}


def test_strict_personal_data_equals_plain_patterns(spark):
    # Made up for the test: addresses and numbers that belong to nobody.
    texts = ["a@b.c.d@e.f x@y @z.z", "1.2.3.4.5.6.7.8 256.1.1.1 01.2.3.4", "4111 1111 1111 1111 4111111111111112", "+1 (555) 010-0000. +12 +123456789012345678", "é+@a-b.c\n" * 3]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    def digits(m):
        return re.sub("[^0-9]", "", m)

    valid = [lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")), lambda m: 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15]
    for text in texts:
        wanted = [(k, m.start(), m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid[k](m[0])]
        assert personal_data.strict_spans(text) == wanted


def test_numbers_of_any_length_are_read():
    long = "1.2.3." + "0" * 5000
    assert personal_data.strict_spans(long) == [(1, 0, len(long))]
    assert personal_data.strict_spans("1.2.3." + "9" * 5000) == []


def test_overlaps_with_sorted_spans():
    spans = [(2, 5), (5, 7), (10, 12)]
    for start in range(14):
        for end in range(start + 1, 15):
            assert personal_data.meets(spans, start, end) == any(s < end and start < e for s, e in spans)


def test_loose_writings_are_found_and_dates_are_not(spark, larger):
    # Made up for the test: personal data of nobody.
    rows = spark.createDataFrame([(1, "call (829) 555-7292 or jo.doe (at) mail4 (dot) example (dot) com"), (2, "on 2015-11-03 12:45 we sold 1 250 000"), (3, None), (4, "")], "doc_id long, text string")
    model = personal_data.fit_redactor(spark.read.parquet(f"{larger}/documents.parquet"))
    found = {r[0]: [s["kind"] for s in r[1]] for r in rows.select("doc_id", personal_data.personal_data(F.col("text"), *model)).collect()}
    assert found == {1: [0, 3], 2: [], 3: [], 4: []}


def test_loose_writings_are_found_where_many_documents_hold_them(spark, larger):
    # Made up for the test: personal data of nobody.
    phone = F.format_string("(%03d) 555-%04d", F.col("doc_id") % 900 + 100, F.col("doc_id") * 37 % 10000)
    mail = F.format_string("jo%d (at) mail%d (dot) example (dot) com", F.col("doc_id"), F.col("doc_id") % 9)
    documents = spark.read.parquet(f"{larger}/documents.parquet").select("doc_id", "text")
    many = documents.withColumn("text", F.when(F.col("doc_id") % 10 == 0, F.concat_ws(" ", "text", F.lit("ask"), phone, F.lit("or"), mail)).otherwise(F.col("text")))
    model = personal_data.fit_redactor(many)
    # Cards are left aside: some of these documents hold two in a row, which no strict pattern takes apart.
    found = many.select("doc_id", F.filter(personal_data.personal_data(F.col("text"), *model), lambda s: ~s["strict"] & (s["kind"] != 2))["kind"].alias("kinds"))
    counts = {(r["added"], tuple(r["kinds"])): r["count"] for r in found.groupBy((F.col("doc_id") % 10 == 0).alias("added"), "kinds").count().collect()}
    assert set(counts) == {(True, (0, 3)), (False, ())}


def test_personal_data_models_learn_from_all_documents(spark, monkeypatch):
    learned = []

    def counting(examples):
        learned.append(examples.count())
        return fit_trees(examples.limit(0))

    monkeypatch.setattr(personal_data, "fit_trees", counting)
    # Made up for the test: addresses of nobody.
    documents = spark.range(30_000).selectExpr("id AS doc_id", "concat('from 10.1.', id % 200, '.', id % 256, ' no ', id) AS text")
    for rows in (documents, documents.where("doc_id < 15000"), documents.where("doc_id >= 15000")):
        personal_data.fit_redactor(rows)
    assert learned[0] == learned[1] + learned[2] > 0


def test_blocks_end_at_block_elements_only():
    cases = {
        "<p>a long <svg><g><title>x</title></g></svg> story</p><p>b</p>": ["a long story", "b"],
        "<p>a <button>no</button><ruby>b</ruby><x-y>c</x-y> d<div>e</div>": ["a bc d", "e"],
        "<ul><li>a<li>b</ul>c<script>1</script>d": ["a", "b", "cd"],
        "<p>a<svg></p><p>b</p>": ["a", "b"],
    }
    for html, blocks in cases.items():
        assert [text for _, text in page_text.PageTree(html).blocks] == blocks


def test_page_text_without_telling_tags(spark, medium):
    trees = page_text.fit_page_trees(spark.read.parquet(f"{medium}/pages.parquet"))
    # Made up for the test: small pages in another style, and broken markup.
    pages = [
        '<body><div class="menu"><a href=x>Home</a></div><div class="post"><h2>A &amp; B</h2><p>First  long paragraph of the story with many words in it.<p>Second '
        'paragraph also has a lot of words, as they do.</div><div class="comments"><p>Nice story!</p></div><script>var a="</p>"</script></body>',
        None,
        "",
        "</p><<>",
    ]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    texts = [r[1] for r in rows.select("page_id", page_text.main_text(F.col("html"), trees)).orderBy("page_id").collect()]
    assert texts[0] == "A & B\nFirst long paragraph of the story with many words in it.\nSecond paragraph also has a lot of words, as they do."
    assert texts[1:3] == ["", ""]


def test_held_out_share_is_stable(spark):
    import zlib

    rows = spark.range(100).select("id", held_out("id").alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in rows)
