"""Secret scans on made-up credentials; none of them was ever valid."""

import random
import re

from recoforge.llm import secret_scan


def base(text):
    """The patterns, applied one match at a time with failing matches dropped."""
    text, out = text or "", []
    kinds = [(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 6),
             ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for kind, (pattern, fits) in enumerate(kinds):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if fits(m)]
    return [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(out)]


def test_patterns_stay_and_formats_add_only_credentials(spark):
    rng = random.Random(3)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    words = lambda: " ".join(draw("abcdefghijklmnopqrstuvwxyz", rng.randrange(2, 22)) for _ in range(30))
    texts = [f"{words()} {rng.choice(['password=', 'Token: ', 'api_key = '])}{draw('0123456789abcdef', 20)} {words()}" for _ in range(300)]
    texts += [f"é{words()} AKIA{draw('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 16)}" for _ in range(100)]
    texts += [None, "", "secret=token: abcdefgh", "password=abc password=abcdef", "AKIA" * 9, "0" * 30, "a" * 100_000, "API_KEY='x'", "\U0001f600 token=123456"]
    hidden = draw("0123456789abcdef", 20)
    texts += [f"{words()} {hidden} {words()}"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, found int")
    formats = secret_scan.infer_formats(docs)
    rows = secret_scan.find_secrets(docs, formats).collect()
    extra = []
    for r in rows:
        spans = [(s.kind, s.start, s.end) for s in r.secrets]
        assert [s for s in spans if s[0] != "format"] == base(r.text)
        extra += [r.text[a:b] for kind, a, b in spans if kind == "format"]
    assert extra == [hidden]
    nothing = secret_scan.infer_formats(docs.limit(0))
    assert secret_scan.find_secrets(docs, nothing).count() == len(texts)


def test_automaton_generalises_repeated_structure():
    automaton = secret_scan.Automaton(["ab" * n for n in range(1, 6) for _ in range(40)])
    assert automaton.log_likelihood("ab" * 4) > automaton.log_likelihood("aabbabab") + 5


def test_one_long_path_does_not_hide_credentials(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))  # made up
    path = "/".join(["some", "long", "path", "of", "ordinary", "words"] * 6)
    hidden = key()
    texts = [f"token={key()} ordinary-words-everywhere in-some-long-text" for _ in range(300)] + [path, f"see {hidden} there"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = secret_scan.find_secrets(docs, secret_scan.infer_formats(docs)).collect()
    assert [r.text[s.start:s.end] for r in found for s in r.secrets if s.kind == "format"] == [hidden]


def test_credentials_without_digits_and_short_ones_are_found(spark):
    rng = random.Random(6)
    words = "something between ordinary sentences because another question without standing together".split()
    prose = lambda: " ".join(rng.choice(words) for _ in range(40))
    letters = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(16))  # made up, like all values here
    short = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(12))
    texts = [f"{prose()} password={letters()} {prose()} token: {short()}" for _ in range(300)]
    hidden = [letters(), short()]
    docs = spark.createDataFrame([(t,) for t in [*texts, f"{prose()} {hidden[0]} {prose()} {hidden[1]}"]], "text string")
    found = secret_scan.find_secrets(docs, secret_scan.infer_formats(docs)).collect()
    assert [r.text[s.start:s.end] for r in found for s in r.secrets if s.kind == "format"] == hidden
