"""Token files and their coder give back exactly what was written."""

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoforge.llm import range_coder, token_files
from recoforge.llm.tokenizing import PieceEncoder
from recoforge.session import checkpoint_root

ODD = [None, "", " ", "a  b \n c\t d", "x  y   z 　 ", "<|endoftext|> hi <|endoftext|>", "it's 'll 12 34é È ̈a",
       "  x \x85y", "a\x00 b\x7f \x7fc <|startoftext|>", "ΑΣ ΣΑΣ İI", "word " * 5000, "\U0001f600 \U0001f600a"]


@pytest.fixture(scope="module")
def tokenizers():
    return pytest.importorskip("tokenizers"), os.environ["TOKENIZER_DIR"]


@given(st.lists(st.integers(0, 2**32 - 1), max_size=60), st.integers(1, 300))
@settings(max_examples=60, deadline=None)
def test_coder_round_trip(ids, times):
    ids = np.array(ids * times, dtype=np.uint32)
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_coder_notices_damage_and_compresses():
    ids = np.random.default_rng(0).zipf(1.4, 30_000).astype(np.uint32) % 50_000
    coded = range_coder.encode(ids)
    assert len(coded["payload"]) < 1.3 * len(ids)
    coded["payload"] = coded["payload"][:50] + bytes([coded["payload"][50] ^ 1]) + coded["payload"][51:]
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(coded)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(tokenizers, name):
    library, folder = tokenizers
    encoder, whole = PieceEncoder(os.path.join(folder, name)), library.Tokenizer.from_file(os.path.join(folder, name))
    rng = np.random.default_rng(3)
    texts = ODD + ["".join(rng.choice(list("ab'sA1. \n\t ̈é<|>"), 40)) for _ in range(2000)]
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, lengths = encoder.encode(pa.array(texts), end=2)
    assert ids.tolist() == [i for w in want for i in [*w, 2]]
    assert lengths.tolist() == [len(w) + 1 for w in want]
    assert encoder.count(pa.array(texts)).tolist() == [len(w) for w in want]


def test_spaces_before_a_special_string_stay_together(tokenizers, tmp_path):
    library, _ = tokenizers
    from tokenizers import models, pre_tokenizers
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {c: i for i, c in enumerate([*alphabet, "\u0120\u0120"])}  # two spaces are one token
    whole = library.Tokenizer(models.BPE(vocab=vocabulary, merges=[("\u0120", "\u0120")]))
    whole.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    whole.add_special_tokens(["<end>"])
    whole.save(str(tmp_path / "small.json"))
    texts = ["a  <end>  b", "a <end>", "a   b  é <end", "<end>  \u4e2d"]
    ids, _ = PieceEncoder(str(tmp_path / "small.json")).encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in whole.encode(t).ids]


def test_files_hold_the_corpus_in_order(spark, tokenizers, monkeypatch):
    library, folder = tokenizers
    name = os.path.join(folder, "byte_bpe_50k.json")
    texts = ODD + [f"text number {i} " * (i % 7) for i in range(200)]
    rows = [(len(texts) - i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part int").repartition(5)
    path = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, name, end_id=2)
    found = sorted(token_files.read_token_files(spark, path, tokens=True).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    whole, at = library.Tokenizer.from_file(name), 0
    want = {}
    for i, t, _ in rows:
        want.setdefault(i, []).append([*whole.encode(t or "", add_special_tokens=False).ids, 2])
    for r in found:
        want[r.id].remove(r.tokens)
        assert (r.start, r.n_tokens) == (at, len(r.tokens))
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, dtype="<u4").tobytes())
        at += r.n_tokens
    empty = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs.limit(0), empty, name, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0
