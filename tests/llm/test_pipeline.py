"""The whole pipeline on a small corpus that the test makes up."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b + c for a in ("the", "an", "wi", "ou") for b in ("ti", "re", "lo") for c in ("n", "ght", "se", "d")]
    text = lambda n=120: " ".join(rng.choice(words) for _ in range(n))
    item = text(20)
    clean = [(i, text(), "en", f"s{i % 2}") for i in range(60)]
    copy = clean[4][1]
    other = [(100, copy, "en", "s0"), (101, copy + " ", "en", None), (102, None, None, None), (103, "1234 5678 ...", "en", "s1"),
             (104, f"{text(30)} {item} {text(30)}", "en", "s1")]
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in clean + other]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {r[0] for r in clean}
    starts = sorted((r.start, r.n_tokens) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_own_columns_come_back_unchanged_and_the_empty_corpus_stays_empty(spark, tmp_path):
    names = ["score", "rejected", "lang_pred", "bits_per_char", "n_words", "overlaps", "epoch", "block", "slot", "position", "others"]
    rng = random.Random(9)
    words = "the thing that other there with this while through".split()
    rows = [(i, " ".join(rng.choices(words, k=50)), "en", "web", 0, *[f"{name} {i}" for name in names]) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([("a", "some other words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and all(r[n] == f"{n} {r.doc_id}" for r in kept for n in names)
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
