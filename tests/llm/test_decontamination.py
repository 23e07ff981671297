"""Benchmark overlaps against a search for every window."""

import random
import re

from recoforge.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return len(doc), len(hit), sorted(names)


def check(spark, window):
    rng = random.Random(window)
    text = lambda n, k: " ".join(rng.choice(["A", "b", "É", "d4", "e"][:k]) for _ in range(n))
    items = [(f"i{i}", text(rng.randrange(1, 12), 5)) for i in range(8)] + [("none", None), ("blank", "!?"), ("i0", "zz b")]
    texts = [text(rng.randrange(30), 2 + i % 4).replace(" ", rng.choice([" ", ", "])) for i in range(60)] + [None, "", "..", "b" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"), window=window)
    rows = found.withColumn("n_hit", decontamination.hit_words()).collect()
    for r in rows:
        names = sorted({n for o in r.overlaps for n in o.items})
        assert (r.n_words, r.n_hit, names) == expected(r.text, items, window), r
    assert any(r.n_hit for r in rows)


def test_overlaps_equal_window_search(spark):
    check(spark, 3)
    check(spark, 5)


def test_several_automata_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 10)
    check(spark, 4)


def test_contaminated_documents_go_and_overlaps_are_cut(spark):
    item = " ".join(f"q{i}" for i in range(15))
    clean = " ".join(f"c{i}" for i in range(400))
    rows = [(1, clean, 0), (2, f"{clean} é {item.upper()}! {clean}", 0), (3, f"short {item}", 0), (4, None, 0), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    left = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, bench).collect()}
    assert left == {1: clean, 2: f"{clean} é ! {clean}", 4: None, 5: ""}
    assert decontamination.remove_benchmark_text(docs, bench.limit(0)).count() == 5
