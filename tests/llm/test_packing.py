"""Packed sequences: exact round trip, little padding, and neighbours as a plain BM25 ranks them."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from recoforge.llm import packing

TOKENIZER = "word_bpe_49k.json"


def test_every_token_lies_in_one_piece(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    words = [a + b for a in ("sta", "mor", "lin", "que") for b in ("ble", "ty", "ned", "rs")]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 20, 150]))) for _ in range(150)]
    texts += [None, "", "same text"] + ["same text"] * 50 + [" ".join(rng.choices(words, k=900))]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    model = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER}")
    want = {None if i == 3 else i: model.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.repartition(3), f"{tokenizer_dir}/{TOKENIZER}", end_id=2, window=128).collect():
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == want.keys()
    for name, ids in want.items():
        at = 0
        for r in sorted(pieces[name], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128 and at & (at - 1) == 0
    assert packing.pack(docs.limit(0), f"{tokenizer_dir}/{TOKENIZER}", end_id=2).count() == 0


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(4)
    docs = [rng.integers(0, 40, size=rng.integers(1, 60)) for _ in range(30)]
    holders = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=40)
    idf = np.log1p((30 - holders + 0.5) / (holders + 0.5))
    average = sum(map(len, docs)) / 30
    index = packing.Index(np.concatenate(docs), np.array([len(d) for d in docs]), idf, average)
    for seed in (0, 7, 29):
        scores = []
        for other in docs:
            times = Counter(other.tolist())
            scores.append(sum(math.log1p((30 - holders[t] + 0.5) / (holders[t] + 0.5)) * times[t] * 2.2
                              / (times[t] + 1.2 * (0.25 + 0.75 * len(other) / average)) for t in set(docs[seed].tolist())))
        assert np.allclose(index.scores(seed, terms=1000), scores)


def test_related_documents_share_windows():
    rng = np.random.default_rng(6)
    topic = rng.permutation(np.repeat(np.arange(5), 8))
    docs = [rng.integers(100 * t, 100 * t + 30, size=50) for t in topic]
    index = packing.Index(np.concatenate(docs), np.full(40, 50), np.ones(500), 50)
    order = packing.fill_order(index, np.full(40, 50), window=400)
    assert sorted(order) == list(range(40))
    assert all(len(set(topic[order[i:i + 8]])) == 1 for i in range(0, 40, 8))
