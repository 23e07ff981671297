"""SimHash groups against a comparison of all pairs."""

import random

from xxhash import xxh64_intdigest

from recoforge.llm import simhash


def fingerprint(text, words=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    found = [w for w in text.split(" ") if w]
    shingles = [" ".join(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member of each node's component, by repeated merging."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(4)
    words = [f"w{i}É" for i in range(40)]
    texts = [None, "", " \t ", "One", "one", "a B", "A b c"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([2, 30, 300]))]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy))
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = simhash.fingerprints(docs).select("doc_id", "fingerprint").cache()
    want = {i: fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in prints.collect()} == want
    found = {r.doc_id: r.component_id for r in simhash.components(prints).collect()}
    assert found == groups(list(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 3)
    assert len(set(found.values())) < len(set(want.values()))


def test_links_find_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in (1, 2, 3, 4)]
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.links(table).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}


def test_dropping_keeps_one_row_of_each_group(spark):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(3, long, 1), (2, long + " ", 2), (2, long + " ", 2), (9, "another text altogether here", 3), (None, "no id at all", 4),
            (None, long, 5), (7, None, 6), (8, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.fingerprint for r in left.collect()) == [2, 3, 4, 6]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
