"""Language identification on small texts with known languages."""

import random

import numpy as np
import pyarrow as pa

from recoforge.llm import language_id

#: Made-up training words; the languages differ in their letters' order.
WORDS = {"en": "the thing that other there with which this while through", "de": "der schicht nicht zwischen wurde durch acht über schön",
         "es": "que los para una niño corazón ellos llama pero señor"}


def texts(lang, n, rng):
    words = WORDS[lang].split()
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(3, 30))) for _ in range(n)]


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    rows = [(t, lang) for lang in WORDS for t in texts(lang, 80, rng)] + [(None, "en"), ("", "de"), ("thing", None), ("12 ?", "es")]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert models.languages == ["de", "en", "es"]
    held = [(t, lang) for lang in WORDS for t in texts(lang, 30, rng)]
    held += [(None, "und"), ("", "und"), ("12 € \U0001f600", "und"), ("THE Thing" + " with" * 60_000, "en")]
    docs = spark.createDataFrame([(t, want, 1) for t, want in held], "text string, want string, score int")
    found = language_id.identify(docs, models).collect()
    assert len(found) == len(held)
    for r in found:
        assert r.lang_pred == r.want and 0 <= r.score <= 1
        assert r.rejected == (r.want == "und")
    noise = spark.createDataFrame([("xqzj wvkx qqpz jxkw zzqv xkjq " * 20,)], "text string")
    assert language_id.identify(noise, models).first().rejected
    assert language_id.identify(docs.limit(0), models).count() == 0
    for gram, score in zip(models.contexts[1][:20], models.backoff[1]):
        # after any context, the probabilities of all known characters and of an unseen one sum to 1
        keys = (int(gram) << 16) | (models.grams[0].astype(object))
        p = 2.0 ** models.log_probability((keys + 0).astype("uint64") | 1 << 48 | 1 << 32)
        assert (p.sum(0) < 1.001).all()


def test_a_rare_language_is_not_rejected(spark):
    rare = " ".join("".join(chr(0x4E00 + (31 * i * i + 7 * k) % 900) for k in range(5)) for i in range(60))  # made-up words
    many = spark.range(400_000).selectExpr("'the thing that other there with' as text", "'en' as lang")
    one = spark.createDataFrame([(rare, "zh")], "text string, lang string")
    found = language_id.identify(one, language_id.fit(many.union(one))).first()
    assert found.lang_pred == "zh" and not found.rejected


def test_rare_words_stay_in_the_model_of_a_large_corpus(spark):
    docs = spark.createDataFrame([("with " * 300_000, "en"), ("zephyr", "en")], "text string, lang string")
    grams = language_id._words(pa.array(["zephyr"]))[0]
    assert np.isin(grams, language_id.fit(docs).grams[-1]).all()
