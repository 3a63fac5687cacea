"""Fill-in-the-middle texts against a plain version, and back to the text."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sparselearn.llm import fill_in_middle as fim
from tests.llm.rows import documents

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    n = len(ends) - 1
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    # Made-up texts with markers, halves of markers and no spaces at all.
    odd = ["a <M> b", "< P> <", "<S", "P>", " ", "\t\n", " a", "a ", "a  b", "日" * 9000, "ab" * 40000 + " c", "x y \x1c"]
    rows = [(i, t) for i, t in enumerate(odd * 12, 1000)]
    docs = documents(spark).select("doc_id", "text", F.lit("kept").alias("form"), F.lit(1).alias("n"))
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    moved = fim.move_middles(docs).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in moved.collect()]
    wanted = [(r.doc_id, *expected(r.doc_id, r.text), r.text or "") for r in docs.select("doc_id", "text").collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert {row[2] for row in found} == {"plain", "spm", "psm"}
    assert fim.move_middles(docs.where("false")).count() == 0


def test_cuts_lie_behind_whole_tokens_wherever_chunks_end(monkeypatch):
    monkeypatch.setattr(fim, "CHUNK_BYTES", 4)
    monkeypatch.setattr(fim, "LONGEST_CHUNK", 7)
    monkeypatch.setattr(fim, "BLOCK", 50)
    r = random.Random(3)
    find = fim.TokenCuts()
    for _ in range(300):
        data = "".join(r.choice(["a", "bc", " ", "\n", "é", "  "]) for _ in range(r.randint(0, 200))).encode()
        ends = [0, *(m.end() for m in re.finditer(TOKEN.pattern.encode(), data))]
        for number in range(len(ends)):
            assert find(data, number, 0) == (len(ends) - 1, 0, ends[number])


def test_a_shared_passage_gives_the_same_chunks():
    r = random.Random(4)
    passage = r.randbytes(20000)

    def chunks(data):
        ends = fim.chunk_ends(data)
        return {data[a:b] for a, b in zip([0, *ends], ends)}

    one, other = chunks(r.randbytes(700) + passage), chunks(r.randbytes(300) + passage)
    assert len(one & other) > 0.9 * len(chunks(passage))
