"""Packing, the dataset manifest and centroid clustering, compared with plain Python on small rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import centroids, manifest, packing


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


def check_packing(pieces, wanted, size):
    """Every id lies in one piece, sequences have no gap, and none needs padding."""
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    assert documents.keys() == wanted.keys()
    for doc_id, own in documents.items():
        at = 0
        for start, ids, total in sorted(own):
            assert start == at and total == len(wanted[doc_id])
            at += len(ids) // 4
        assert np.frombuffer(b"".join(ids for _, ids, _ in sorted(own)), "<u4").tolist() == wanted[doc_id]
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        assert at <= size and at & (at - 1) == 0
    return sequences


def test_packing_keeps_every_token_and_needs_no_padding(spark, library):
    choice = random.Random(1)
    odd = [None, "", "   ", "a" * 5000, "É́ x\tY\n\nz ΑΣ ΑΣΑ 漢字", "it's 2015! don't", "x y\x1cz"]
    texts = odd + [" ".join(choice.choices(["loan", "Rate", "unwahrscheinlich", "été,", "12.5%"], k=choice.randrange(300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id int, text string, start int, ids int").repartition(7)
    wanted = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for size in (64, 4096):
        packed = packing.pack_documents(docs, size=size, open_windows=4)
        lengths = check_packing(packed.collect(), wanted, size)
        short = [s for s in lengths.values() if sum(n for _, n in s) < size]
        assert len(short) <= size.bit_length()
    sequences = packing.training_sequences(packed).agg(F.sum(F.octet_length("ids"))).first()[0]
    assert sequences == 4 * sum(map(len, wanted.values()))
    assert packing.pack_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(docs, size=100)


def test_documents_are_cut_only_when_no_window_has_room():
    packer = packing.Packer(8, 2)
    assert not list(packer.place(1, bytes(4 * 5))) and not list(packer.place(2, bytes(4 * 6)))
    assert [[p.doc_id for p in w] for w in packer.place(3, bytes(4 * 2))] == [[2, 3]]
    assert [len(w) for w in packer.place(4, bytes(4 * 20))] == [1, 1]
    assert sorted(w.room for w in packer.open) == [3, 4]


def test_checksums_of_packed_documents(spark, small, library):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in packing.packed_documents(spark, small).collect():
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        part = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4").tobytes()
        assert (row["ids_crc32"], row["doc_tokens"]) == (zlib.crc32(part), len(ids))


def proofs_of(leaves):
    """Root and sibling lists of one tree, built level by level."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            beside = i ^ 1
            paths[leaf].append((i % 2 == 1, nodes[beside] if beside < len(nodes) else ""))
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def test_manifest_equals_trees_built_level_by_level(spark):
    rows = [("a", i, sha("a", str(i))) for i in range(300)] + [("b", i, sha("b", str(i))) for i in range(17)] + [("é", 5, sha("é"))]
    rows += [(None, i, sha("n", str(i))) for i in (None, *range(16))] + [("c", 1, sha("same"))] * 2
    leaves = spark.createDataFrame([(*r, 0) for r in rows], "lang string, doc_id long, leaf string, path int").repartition(5)
    groups = {}
    for lang, doc_id, leaf in rows:
        groups.setdefault(lang, []).append((-1 if doc_id is None else doc_id, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: proofs_of([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, tops = proofs_of([trees[g][0] for g in order])
    wanted = sorted(
        (leaf, trees[g][0], root, own + top) for g, top in zip(order, tops) for (_, leaf), own in zip(sorted(groups[g]), trees[g][1])
    )
    found = manifest.merkle_proofs(leaves, "lang", ["doc_id"]).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path")))
    got = found.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in got) == wanted
    assert {r["folded"] for r in got} == {root}
    assert manifest.merkle_proofs(leaves.limit(0), "lang", ["doc_id"]).count() == 0
    single = manifest.merkle_proofs(leaves.where("lang = 'é'"), "lang", ["doc_id"]).first()
    assert (single["leaf"], single["root"], single["path"]) == (sha("é"), sha("é"), [])


def test_changed_documents_fail_their_proof(spark, small):
    documents = {r["doc_id"]: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = manifest.manifest_proofs(spark, small).collect()
    assert len(rows) == len(documents) and len({r["root"] for r in rows}) == 1
    for r in rows:
        d = documents[r["doc_id"]]
        values = [None if v is None else str(v) for v in (d["doc_id"], d["source"], d["lang"], d["n_chars"], d["text"])]
        assert r["leaf"] == sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        assert r["verified"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 != 0 or d["n_chars"] is None)


def plain_clusters(points, centres, rounds):
    def assign():
        apart = ((points[:, None, :] - centres) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        own = assign()[0]
        centres = np.array([np.floor_divide(points[own == j].sum(axis=0), (own == j).sum()) if (own == j).any() else c for j, c in enumerate(centres)])
    return *assign(), centres


def test_clusters_equal_plain_rounds(spark):
    choice = np.random.default_rng(4)
    data = choice.normal(size=(900, 4)) + 3 * choice.integers(0, 3, size=(900, 1))
    data[5:40] = data[4]  # copies, so that some distances tie
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [1.0] * 3, 1), (902, [float("nan")] * 4, 1), (903, [None] * 4, 1), (904, [float("inf")] * 4, 1), (905, [1e30] * 4, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(6)
    points = centroids.whole_points(frame, dimensions=4)
    found, final = centroids.cluster_points(points, clusters=7, rounds=9)
    whole = np.floor(data * 1024).astype(np.int64)
    start = sorted(range(900), key=lambda i: sha(f"3:{i}"))[:7]
    own, apart, centres = plain_clusters(whole, whole[start], 9)
    assert (final == centres).all()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == {i: (int(own[i]), int(apart[i])) for i in range(900)}
    assert centroids.cluster_points(points.limit(0))[0].count() == 0
    assert {r["cluster"] for r in centroids.cluster_points(points.limit(3))[0].collect()} == {0, 1, 2}


def test_bounds_spare_most_distances():
    choice = np.random.default_rng(5)
    points = (choice.normal(size=(500, 8)) * 50 + 4000 * choice.integers(0, 4, size=(500, 1))).astype(np.int64)
    first = np.array([[0] * 8, [4000] * 8, [8000] * 8, [12000] * 8])
    squares = ((points[:, None, :] - first) ** 2).sum(axis=2)
    cluster, distances, measured = squares.argmin(axis=1), np.sqrt(squares), np.zeros((500, 4), np.int32)
    history = np.stack([first, first + 3, first - 3])
    assert (centroids.nearest(points, cluster, distances, measured, history) == cluster).all()
    assert not measured.any()


def test_inertia_of_embeddings(spark, small):
    rows = centroids.embedding_clusters(spark, small).collect()
    assert {r["inertia"] for r in rows} == {sum(r["distance"] for r in rows)}
    sums = {}
    for r in rows:
        sums[r["cluster"]] = sums.get(r["cluster"], 0) + r["distance"]
    assert all(r["cluster_inertia"] == sums[r["cluster"]] for r in rows)


def test_remembered_words_encode_like_the_library(library):
    library.encode_special_tokens = True
    encoder = packing.WordEncoder(library.to_str())
    rng = random.Random(1)
    signs = "abzZAéÉßẞøſKÅİΣς̈́ \n\r\t.,;:!?'*-_\"12٣中あ<|>[]~`@stremdl"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20_000)]
    for text in [*texts, "", "it's, don't.", "<s> [UNK] <|endoftext|>", "word," * 50]:
        wanted = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(encoder.encode(text)).cast("I")) == wanted, text
