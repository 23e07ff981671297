"""Token counts against the library, with and without a filled cache."""

import os
import uuid

import pytest

from recoforge.llm import token_counts
from recoforge.session import checkpoint_root


def test_counts_equal_the_library_and_are_cached(spark, monkeypatch):
    library = pytest.importorskip("tokenizers")
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = library.Tokenizer.from_file(name)
    texts = [None, "", " ", "Hello  world's\n12", "hello world's 12", "<|endoftext|> a", "<|ENDOFTEXT|> a", "é" * 3000, "x y"] + ["same text"] * 20
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, content int")
    cache = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    want = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}

    def count(docs):
        return {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, name, cache).collect()}

    assert count(docs.where("doc_id < 7")) == {i: n for i, n in want.items() if i < 7}
    stored = spark.read.parquet(cache).count()
    assert count(docs) == want
    assert spark.read.parquet(cache).count() == stored + 3
    assert count(docs) == want
    assert spark.read.parquet(cache).count() == stored + 3
    assert count(docs.limit(0)) == {}
