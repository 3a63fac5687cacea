"""Near-duplicates, shared lines and repeated passages against plain versions."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparselearn.llm import substring_dedup
from sparselearn.llm.components import connected_components
from sparselearn.llm.embedding_dedup import near_duplicate_vectors
from sparselearn.llm.line_dedup import drop_common_lines
from sparselearn.llm.simhash import allocate, fingerprint_links, near_duplicates, text_fingerprint
from sparselearn.llm.substring_dedup import drop_repeated_passages
from tests.llm.rows import documents


def components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == components([x for x in links if x != (7, 7)])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_all_close_fingerprints_link(spark):
    r = np.random.default_rng(4)
    centres = r.integers(0, 2**63, 40, dtype=np.int64)
    values = {int(c ^ np.bitwise_or.reduce(np.int64(1) << r.integers(0, 63, n))) for c in centres for n in range(1, 9)}
    found = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}
    assert {(x.a, x.b) for x in found.collect()} == expected and expected


def test_thresholds_are_the_cheapest():
    assert allocate([[0, 5, 9], [0, 1, 2]], 2) == (2, [-1, 1])


def test_near_duplicate_groups(spark):
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    prints = {r.text: text_fingerprint(r.text or "") for r in rows}
    ids = [(r.doc_id, prints[r.text]) for r in rows if r.doc_id is not None]
    expected = components([(a, b) for a, x in ids for b, y in ids if (x ^ y).bit_count() <= 4])
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == expected[r.doc_id] for r in found if r.doc_id is not None)
    assert near_duplicates(docs.where("false")).count() == 0


def test_shared_lines_stay_in_the_last_document(spark):
    docs = documents(spark)
    holders, rows = defaultdict(set), docs.collect()

    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").encode().lower().decode()

    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if r.doc_id is None else r.doc_id)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    expected = []
    for r in rows:
        own = -1 if r.doc_id is None else r.doc_id
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), own) == own]
        expected.append((own, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_common_lines(docs)
    assert found.columns == ["doc_id", "text", "n_words", "offset", "n_lines", "n_dropped"]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == sorted(expected)
    assert keeper and drop_common_lines(docs.where("false")).count() == 0


@pytest.mark.parametrize(("window", "shard_segments"), [(7, 10_000), (20, 10_000), (7, 1)])
def test_repeated_passages_stay_where_they_are_first(spark, monkeypatch, window, shard_segments):
    monkeypatch.setattr(substring_dedup, "SHARD_SEGMENTS", shard_segments)
    docs = documents(spark).where("doc_id is null or doc_id <> 16")
    seen, expected = set(), {}
    for own, text in sorted({(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()}):
        words = text.encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            gone |= set(range(i, i + window)) if passage in seen else set()
            seen.add(passage)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected[own] = (kept, len(words), len(gone))
    found, given = drop_repeated_passages(docs, window), {r.doc_id: r.text for r in docs.collect()}
    for r in found.collect():
        left = b" ".join((r.text or "").encode().split()).decode()
        assert (left, r.n_words, r.n_removed) == expected[-1 if r.doc_id is None else r.doc_id]
        assert r.n_removed or r.text == given[r.doc_id]
    assert found.count() == docs.count() and sum(x[2] for x in expected.values()) > 100
    assert drop_repeated_passages(docs.where("false"), window).count() == 0


def test_only_repeated_words_are_cut_out(spark):
    passage = " ".join(f"w{i}" for i in range(9)) + "\n\n  " + "\t".join(f"v{i}" for i in range(9))
    texts = [f"# One\n\n{passage}\n", f"  def two():\n    {passage}\n\n    end  one\n{passage}", "\n a\n\n  b ", passage, None]
    left = [texts[0], "  def two():\n    \n\n    end  one\n", texts[2], "", None]
    found = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 9)
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(left))


def test_no_shard_holds_all_copies_of_a_passage(spark, monkeypatch):
    search, largest = substring_dedup._search_shards, []

    def watched(pieces, window):
        largest.append(pieces.groupBy("shard").count().agg(F.max("count")).first()[0] or 0)
        return search(pieces, window)

    monkeypatch.setattr(substring_dedup, "_search_shards", watched)
    passage = F.lit(" ".join(f"w{i}" for i in range(20)))
    around = [F.concat_ws(" ", *(F.concat(F.lit(f"{side}{i}x"), "id") for i in range(20))) for side in "ab"]
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", around[0], passage, around[1]).alias("text"))
    found = drop_repeated_passages(docs).groupBy("n_removed").agg(F.count("*"), F.min("doc_id"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0), (20, 11_999, 1)]
    assert largest[0] <= substring_dedup.SHARD_SEGMENTS


def test_close_vectors_link_within_their_label(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(12, 40))
    vectors = [(centres[i % 12] + r.normal(size=40) * 0.3).astype(np.float32) for i in range(300)]
    rows = [(i, v.tolist(), int(i % 3 > 0)) for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[5][1], 1) for i in range(4)]
    odd = [None, [0.0] * 40, [float("nan")] * 40, [None] * 40, [float("inf")] + [1.0] * 39, []]
    alone = [(400 + i, v, 1) for i, v in enumerate(odd)] + [(450, rows[0][1], None)]
    table = spark.createDataFrame([*rows, *alone, rows[0]], "vec_id long, embedding array<float>, label int")
    unit = np.array([v for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    groups = components([(i, j) for i, j in zip(*np.nonzero(near))])
    expected = {rows[i][0]: (int(near[i].sum()), rows[groups.get(i, i)][0]) for i in range(len(rows))}
    expected |= {i: (0, i) for i, _, _ in alone}
    found = near_duplicate_vectors(table, block_rows=32).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and near.sum() > 50
    assert near_duplicate_vectors(table.where("false")).count() == 0
