"""Exact duplicates against a plain comparison of normalised texts."""

import random
import re
from hashlib import sha256

import pyarrow as pa

from recoforge.llm import exact_dedup

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def check(spark, id_bytes=exact_dedup.ID_BYTES):
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(9999)}é" for _ in range(20_000))
    texts = [None, "", " ", "\t\n", "a b", "a \x0b b", " a b", "a b", "a\xa0b", "ab", long, long.replace(" ", "\n\n"), long + "x", "y" + long,
             "z" * 200_000, "z" * 200_001, "z" * 200_000]
    rows = [(50 - i, t, "x") for i, t in enumerate(texts)] + [(46, "a b", "x"), (None, "a b", "x"), (None, "only here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string").repartition(3)
    found = exact_dedup.duplicate_groups(docs, id_bytes=id_bytes).collect()
    want = {}
    for i, t, _ in rows:
        want.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    want = {sha256(t.encode()).hexdigest(): ids for t, ids in want.items()}
    assert len(found) == len(rows)
    for r in found:
        ids = want[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(want)


def test_groups_equal_plain_comparison(spark):
    check(spark)


def test_clashing_identifiers_are_noticed(spark):
    """With identifiers of one byte, different chunks clash under most salts."""
    check(spark, id_bytes=1)


def test_chunks_join_to_the_text_and_survive_an_insertion():
    rng = random.Random(0)
    text = " ".join("".join(rng.choice("abcdefgh ") for _ in range(300_000)).split())
    (_, ids, chunks), (_, shifted, _) = exact_dedup._chunks(pa.array([text, "new start " + text]), 0, 16)
    assert b"".join(chunks).decode() == text and len(ids) > 20
    assert len(set(ids) & set(shifted)) >= len(ids) - 3


def test_empty_table(spark):
    assert exact_dedup.duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
