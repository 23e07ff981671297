"""Token alignment against one that compares every pair of tokens in plain Python. All texts are made up for the test."""

import random
from collections import Counter
from hashlib import sha256

from recoforge.llm.alignment import ByteTokens, align

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_groups(text, a, b, a_bytes, b_bytes):
    """Groups as pairs of id lists, or None if a text has no tokens."""
    whole = b" " + (text or "").encode()
    if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
        return None
    ends = lambda ids, table: [sum(len(table[i]) for i in ids[:k + 1]) for k in range(len(ids))]
    a_ends, b_ends = ends(a, a_bytes), ends(b, b_bytes)
    cuts = [0, *sorted({*a_ends} & {*b_ends})]
    inside = lambda ids, own, low, high: [i for i, end in zip(ids, own) if low < end <= high]
    return [(inside(a, a_ends, x, y), inside(b, b_ends, x, y)) for x, y in zip(cuts, cuts[1:])]


def test_equals_plain_alignment(spark, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    rng = random.Random(5)
    words = ["the", "retriever", "unüblich", "été", "x1y2", "<|endoftext|>", "</s>", "日本語のテキスト", "🙂🙃", "\t", "\n\n", "  ", "ſtill", "zzzzzzzzzz", "Ⅷ", "don't"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 4, 30]))) for _ in range(60)]
    texts += [None, "", " ", "   ", "a ", "lost▁bytes", "same text", "same text", "\x00", "word " * 3000, "ab" * 4000]
    first, second = f"{tokenizer_dir}/{FIRST}", f"{tokenizer_dir}/{SECOND}"
    a_model, b_model = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_model.encode_special_tokens = True
    byte = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)])
    b_bytes = [byte(i) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in range(b_model.vocab_size())]

    groups, links, holders = {}, {}, Counter()
    for i, text in enumerate(texts):
        found = plain_groups(text, a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or ""),
                             ByteTokens(first).bytes, b_bytes)
        groups[i] = found or []
        links[i] = Counter((x, y) for a, b in groups[i] for x in a for y in b)
        holders.update(links[i].keys())
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    want = {}
    for i, own in groups.items():
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        want[i] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(links[i].values()),
                   sum(n for (x, y), n in links[i].items() if holders[x, y] == most[x]), sum(n * holders[p] for p, n in links[i].items()),
                   sha256(listed.encode()).hexdigest() if own else "")

    docs = spark.createDataFrame([(i, t, "other", -1) for i, t in enumerate(texts)], "doc_id int, text string, shard string, n_a int")
    found = {r.id: tuple(r)[1:] for r in align(docs.repartition(3), first, second).collect()}
    assert found == want
    assert align(docs.limit(0), first, second).count() == 0
