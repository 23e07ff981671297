"""Column expressions of the catalogue cleaning, on small made-up metadata lines."""

import json

import pytest

from recoforge.operators.catalog import buckets, clean_records
from recoforge.sources import metadata as meta


def _lines(spark, records):
    rows = [(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "line_no long, line string")


def _clean(spark, records):
    parsed = meta.parse_lines(_lines(spark, records))
    return {r["id"]: r for r in clean_records(meta.winning_records(parsed)).collect()}


#: Made-up price fields by the price expected from them.
PRICES = [(p, want) for want, fields in {
    8.25: [8.25, "8.25", "$8.25", " $8.25 ", "$8.25 - $31.00"], 2450.5: ["$2,450.50", 2450.5], 300.0: ["3e2", 300],
    None: [None, "", " ", "None", "from $8.25", "free", 0, "0", -2, "-2", "$", False, "nan", "inf"],
}.items() for p in fields]


def test_clean_price_cases(spark):
    recs = [{"parent_asin": f"P{i}", "title": "t", "price": p} for i, (p, _) in enumerate(PRICES)]
    got = _clean(spark, recs)
    for i, (raw, want) in enumerate(PRICES):
        assert got[f"P{i}"]["price"] == (pytest.approx(want) if want is not None else None), raw


IMAGES = [
    ({"large": ["", "u1"], "thumb": ["t1"]}, "u1"),
    ({"hi_res": [], "thumb": ["t1"]}, "t1"),
    ([{"thumb": "t", "large": "L"}, {"large": "L2"}], "L"),
    ([{"variant": "MAIN"}, "s1"], "s1"),
    (["", "s2"], "s2"),
    (None, None), ([], None), ({}, None), ([{}], None), ({"large": []}, None),
]


def test_first_image_shapes(spark):
    recs = [{"parent_asin": f"I{i}", "title": "t", "images": im} for i, (im, _) in enumerate(IMAGES)]
    got = _clean(spark, recs)
    for i, (im, want) in enumerate(IMAGES):
        assert got[f"I{i}"]["image"] == want, im


def test_usable_line_rule_and_first_wins(spark):
    records = [
        "{bad json", "", "null", "[1, 2]", {"title": "no id"}, {"parent_asin": 5, "title": "x"},
        {"parent_asin": "A", "title": "   "}, {"parent_asin": "A", "title": " First A \t"},
        {"parent_asin": "A", "title": "Second A"}, {"parent_asin": "B", "title": None},
        {"parent_asin": "B", "title": "B wins"},
    ]
    parsed = meta.parse_lines(_lines(spark, records))
    winners = {r["parent_asin"]: r["line_no"] for r in meta.first_usable_lines(parsed).collect()}
    assert winners == {"A": 7, "B": 10}
    rejects = {r["line_no"]: r["reason"] for r in meta.rejected_lines(parsed).collect()}
    assert rejects == {0: "broken", 1: "broken", 2: "not_object", 3: "not_object", 4: "no_id", 5: "no_id",
                       6: "blank_title", 8: "duplicate", 9: "blank_title"}
    got = _clean(spark, records)
    assert got["A"]["title"] == "First A"


def test_text_flattening_and_caps(spark):
    rec = {"parent_asin": "T", "title": "  Title  ", "features": [["a", ["b"]], "c", None],
           "description": ["d" * 3000], "categories": ["Electronics", "", "Audio"], "store": " Shop ",
           "main_category": "Main"}
    got = _clean(spark, [rec])["T"]
    assert got["text"].startswith("Title a b c  " + "d" * 10)
    assert len(got["text"]) == len("Title a b c  ") + 2500 + len(" Electronics  Audio  Shop ")
    assert got["categories"] == ["Electronics", "Audio"]
    assert got["store"] == "Shop"
    long_title = _clean(spark, [{"parent_asin": "L", "title": "x" * 400}])["L"]["title"]
    assert len(long_title) == 300


def test_slug_and_folding(spark):
    from pyspark.sql import functions as F

    from recoforge.functions.unicode_folding import slugify
    names = {"Computers & Accessories": "computers-accessories",
             "GPS, Finders & Accessories": "gps-finders-accessories",
             "Headphones, Earbuds & Accessories": "headphones-earbuds-accessories",
             "eBook Readers & Accessories": "ebook-readers-accessories",
             "Café Electronics": "cafe-electronics", "!!!": "other"}
    df = spark.createDataFrame([(k,) for k in names], "name string").select("name", slugify(F.col("name")).alias("s"))
    assert {r["name"]: r["s"] for r in df.collect()} == names
    # five Home Audio records plus one whose main category is Home Audio; min bucket 3
    rows = [(f"h{i}", "Home Audio", ["Electronics", "Home Audio"]) for i in range(5)]
    rows += [("promo", "Home Audio", ["Electronics", "Promo"]), ("big1", None, ["Big"]), ("big2", None, ["Big"]),
             ("tiny", None, ["Tiny"])]
    cat = spark.createDataFrame(rows, "id string, main_category string, categories array<string>")
    folded = {r["id"]: r["bucket"] for r in buckets(cat, 3).collect()}
    assert folded["promo"] == "Home Audio"
    assert folded["tiny"] == "Other" and folded["big1"] == "Other"
    assert len(folded) == len(rows)


def test_brand_and_short_title(spark):
    from pyspark.sql import functions as F

    from recoforge.functions.catalog_columns import clean_brand, short_title
    brands = {"Jane Doe (Author)": "Jane Doe", "X  (actor) ": "X", "(Director)": None, "Acme": "Acme",
              "A (Author) B": "A (Author) B", "": None}
    df = spark.createDataFrame([(k,) for k in brands], "s string").select("s", clean_brand(F.col("s")).alias("b"))
    assert {r["s"]: r["b"] for r in df.collect()} == brands
    t = "word " * 20
    df = spark.createDataFrame([("short",), (t,), ("x" * 70,)], "t string").select(
        "t", short_title(F.col("t")).alias("s"))
    got = {r["t"]: r["s"] for r in df.collect()}
    assert got["short"] == "short"
    assert got[t] == ("word " * 12)[:59] + "…"
    assert got["x" * 70] == "x" * 60 + "…"


def test_lines_must_be_one_json_value(spark):
    """Made-up lines; text behind the first value makes a line broken, in a session with default settings too."""
    from recoforge.sources import metadata
    good = '{"parent_asin":"A","title":"t"}'
    lines = {good: None, " " + good + " \t": None, '{"parent_asin":"A","title":"x","title":"t"}': None, "7": "not_object", f"[{good}]": "not_object"}
    lines |= {good + rest: "broken" for rest in (" junk", good, "," + good, "],[", "},{", "]", "}", ',"k":1', ":1")}
    lines |= {"": "broken", '{"parent_asin"': "broken"}
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    found = metadata.parse_lines(rows).select("line", "reason").collect()
    assert {r.line: r.reason for r in found} == lines


def test_nested_lists_and_numbers_become_plain_text(spark):
    deep = ["a", ["b", ["c", ["d", ["e", [["f \"q\", [x]", None], [], 1e10, 12, True]]]]]]
    recs = [{"parent_asin": "D", "title": "t", "features": deep}, {"parent_asin": "N", "title": "t", "features": [1e10, 2.50, 3, 0.001]}]
    got = _clean(spark, recs)
    assert got["D"]["text"] == 't a b c d e f "q", [x]   10000000000 12 true'
    assert got["N"]["text"] == "t 10000000000 2.5 3 0.001"
