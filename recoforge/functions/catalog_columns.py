"""Column expressions that clean raw product metadata.

Raw metadata lines are parsed once into a VARIANT column (``rec``); every
expression here reads that column with ``variant_get`` and type probes, so the
whole cleaning step stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators \x1c-\x1f.
WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"

# Number grammar accepted for price strings: optional '+', digits with an
# optional point, optional exponent. Words such as 'inf' or 'nan' are refused.
PRICE_NUMBER_RE = r"^[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Image variants in order of preference.
IMAGE_KEYS = ("large", "hi_res", "thumb")

# The root category most paths start with; browsing skips it.
ROOT_CATEGORY = "Electronics"
FALLBACK_BUCKET = "Other"

# Field caps of a catalogue record, in characters (Unicode code points).
TITLE_MAX = 300
STORE_MAX = 120
CATEGORIES_MAX = 6
FEATURES_TEXT_MAX = 1500
DESCRIPTION_TEXT_MAX = 2500
CONTENT_TEXT_MAX = 5000

# Depth up to which nested lists are walked element by element; the members of
# deeper lists are read off their JSON text.
FLATTEN_DEPTH = 3

_NUMERIC_TYPES = "('TINYINT','SMALLINT','INT','BIGINT','FLOAT','DOUBLE')"


def ws_strip(c: Column) -> Column:
    """Trim leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, _STRIP_RE, "")


def _vtype(expr: str) -> str:
    return f"schema_of_variant({expr})"


def _is_string(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {_vtype(expr)} = 'STRING')"


def _is_number(expr: str) -> str:
    return f"({expr} IS NOT NULL AND ({_vtype(expr)} IN {_NUMERIC_TYPES} OR {_vtype(expr)} LIKE 'DECIMAL%'))"


def field(rec: str, name: str) -> str:
    """SQL for the VARIANT value of a top-level field (NULL when absent)."""
    return f"variant_get({rec}, '$.{name}')"


def string_field(rec: str, name: str) -> Column:
    """A field's value when it is a JSON string, else NULL."""
    v = field(rec, name)
    return F.expr(f"CASE WHEN {_is_string(v)} THEN cast({v} AS string) END")


def is_object(rec: str) -> Column:
    return F.expr(f"({rec} IS NOT NULL AND {_vtype(rec)} LIKE 'OBJECT%')")


def _scalar_sql(expr: str) -> str:
    """A scalar as text; numbers that JSON writes with an exponent in plain decimal form."""
    plain = f"regexp_replace(cast(try_cast(cast({expr} AS double) AS decimal(38,10)) AS string), '[.]?0+$', '')"
    return f"CASE WHEN {_vtype(expr)} = 'DOUBLE' THEN coalesce({plain}, cast({expr} AS string)) ELSE cast({expr} AS string) END"


def _flatten_sql(expr: str, depth: int) -> str:
    if depth == 0:
        # strings, empty lists and other scalars, in the order of the text
        members = rf"""regexp_extract_all(to_json({expr}), r'"(?:[^"\\]|\\.)*"|\[\]|[^\[\],"]+', 0)"""
        return (f"CASE WHEN {expr} IS NULL OR is_variant_null({expr}) THEN '' "
                f"WHEN {_vtype(expr)} LIKE 'ARRAY%' THEN array_join(transform({members}, m -> "
                f"CASE WHEN m IN ('null', '[]') THEN '' ELSE {_scalar_sql('parse_json(m)')} END), ' ') "
                f"ELSE {_scalar_sql(expr)} END")
    x = f"x{depth}"
    return (f"CASE WHEN {expr} IS NULL OR is_variant_null({expr}) THEN '' "
            f"WHEN {_vtype(expr)} LIKE 'ARRAY%' THEN array_join(transform("
            f"cast({expr} AS array<variant>), {x} -> {_flatten_sql(x, depth - 1)}), ' ') "
            f"ELSE {_scalar_sql(expr)} END")


def flatten_text(rec: str, name: str) -> Column:
    """A field as plain text: null/absent -> '', lists joined by one space
    recursively (null members count as ''), scalars as their text."""
    return F.expr(_flatten_sql(field(rec, name), FLATTEN_DEPTH))


def clean_price(rec: str) -> Column:
    """Positive price from a JSON number or a loosely formatted string.

    Numbers stay when > 0. Strings are trimmed, leading '$' removed, commas
    dropped; the first white-space token, up to its first '-', must be a plain
    decimal number > 0. Anything else gives NULL.
    """
    v = field(rec, "price")
    as_number = F.expr(f"CASE WHEN {_is_number(v)} THEN cast({v} AS double) END")
    s = F.expr(f"CASE WHEN {_is_string(v)} THEN cast({v} AS string) END")
    s = F.replace(F.regexp_replace(ws_strip(s), r"^\$+", ""), F.lit(","), F.lit(""))
    token = F.regexp_extract(s, rf"(?U)^{WS_CLASS}*([^\s\x1c-\x1f]*)", 1)
    token = F.substring_index(token, "-", 1)
    parsed = F.when(token.rlike(PRICE_NUMBER_RE), token.try_cast("double"))
    value = F.coalesce(as_number, parsed)
    return F.when(value > 0, value)


def _first_nonempty_string(array_sql: str, var: str) -> str:
    return (f"try_element_at(filter(transform({array_sql}, {var} -> CASE WHEN {_is_string(var)} "
            f"THEN nullif(cast({var} AS string), '') END), {var}s -> {var}s IS NOT NULL), 1)")


def first_image(rec: str) -> Column:
    """One display image URL from the images field, whatever its shape.

    Object of lists: first non-empty string of 'large', then 'hi_res', then
    'thumb'. List: walk the elements in order; an object element yields its
    first non-empty of the three keys, a non-empty string yields itself.
    """
    im = field(rec, "images")
    obj_parts = ", ".join(
        _first_nonempty_string(f"try_variant_get({im}, '$.{k}', 'array<variant>')", f"o{i}")
        for i, k in enumerate(IMAGE_KEYS))
    elem_parts = ", ".join(
        f"CASE WHEN {_is_string(f'variant_get(e, {chr(39)}$.{k}{chr(39)})')} "
        f"THEN nullif(cast(variant_get(e, '$.{k}') AS string), '') END"
        for k in IMAGE_KEYS)
    list_pick = (f"try_element_at(filter(transform(try_variant_get({im}, '$', 'array<variant>'), e -> "
                 f"CASE WHEN {_vtype('e')} LIKE 'OBJECT%' THEN coalesce({elem_parts}) "
                 f"WHEN {_is_string('e')} THEN nullif(cast(e AS string), '') END), p -> p IS NOT NULL), 1)")
    return F.expr(
        f"CASE WHEN {im} IS NULL OR is_variant_null({im}) THEN NULL "
        f"WHEN {_vtype(im)} LIKE 'OBJECT%' THEN coalesce({obj_parts}) "
        f"WHEN {_vtype(im)} LIKE 'ARRAY%' THEN {list_pick} END")


def category_list(rec: str) -> Column:
    """The categories list as strings, in order, empty entries kept; [] when absent."""
    cats = field(rec, "categories")
    return F.expr(
        f"coalesce(filter(transform(try_variant_get({cats}, '$', 'array<variant>'), "
        f"c -> CASE WHEN {_is_string('c')} THEN cast(c AS string) END), c -> c IS NOT NULL), "
        f"array())")


def product_text(rec: str) -> Column:
    """Content text: title, features, description, categories and store.

    Parts in order, non-empty ones joined by one space, cut to 5000 code
    points. Review text is never part of it, so an item's content vector does
    not depend on how often it was reviewed.
    """
    title = ws_strip(string_field(rec, "title"))
    features = F.substring(flatten_text(rec, "features"), 1, FEATURES_TEXT_MAX)
    description = F.substring(flatten_text(rec, "description"), 1, DESCRIPTION_TEXT_MAX)
    categories = F.array_join(category_list(rec), " ")
    store_v = field(rec, "store")
    store = F.expr(f"CASE WHEN {store_v} IS NULL OR is_variant_null({store_v}) THEN '' "
                   f"ELSE cast({store_v} AS string) END")
    parts = [F.nullif(p, F.lit("")) for p in (title, features, description, categories, store)]
    return F.substring(F.concat_ws(" ", *parts), 1, CONTENT_TEXT_MAX)


def clean_title(rec: str) -> Column:
    return F.substring(ws_strip(string_field(rec, "title")), 1, TITLE_MAX)


def clean_store(rec: str) -> Column:
    store_v = field(rec, "store")
    raw = F.expr(f"CASE WHEN {store_v} IS NULL OR is_variant_null({store_v}) THEN NULL "
                 f"ELSE cast({store_v} AS string) END")
    return F.nullif(F.substring(ws_strip(raw), 1, STORE_MAX), F.lit(""))


def clean_categories(rec: str) -> Column:
    """Non-empty category names in order, at most the first six."""
    return F.slice(F.filter(category_list(rec), lambda c: c != ""), 1, CATEGORIES_MAX)


def scalar_field(rec: str, name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get({rec}, '$.{name}', '{sql_type}')")


def browse_bucket(categories: Column, main_category: Column) -> Column:
    """Raw browse category: first path entry that is not the root, else
    main_category when non-empty, else 'Other'."""
    first = F.try_element_at(
        F.filter(categories, lambda c: (c != "") & (c != ROOT_CATEGORY)), F.lit(1))
    return F.coalesce(first, F.nullif(main_category, F.lit("")), F.lit(FALLBACK_BUCKET))


# Credit suffixes that leak into the brand of books and films.
CREDIT_SUFFIXES = ("Author", "Actor", "Director", "Publisher")
_CREDIT_RE = rf"(?iU){WS_CLASS}*\((?:{'|'.join(CREDIT_SUFFIXES)})\){WS_CLASS}*$"


def clean_brand(store: Column) -> Column:
    """Display brand: drop one trailing credit such as '(Author)', trim, empty -> NULL."""
    return F.nullif(ws_strip(F.regexp_replace(store, _CREDIT_RE, "")), F.lit(""))


SHORT_TITLE_MAX = 60
# A cut on a space is used only when that space lies past this 0-based position.
SHORT_TITLE_MIN_CUT = 36


def short_title(title: Column, max_len: int = SHORT_TITLE_MAX,
                min_cut: int = SHORT_TITLE_MIN_CUT) -> Column:
    """Title cut to ``max_len`` characters on a word boundary, with an ellipsis."""
    head = F.substring(title, 1, max_len)
    # 0-based position of the last space in head, -1 when none.
    last_space = F.when(F.locate(" ", head) > 0,
                        F.length(head) - F.locate(" ", F.reverse(head)))
    cut = F.when(last_space > min_cut, F.substring(head, 1, last_space)).otherwise(head)
    shortened = F.concat(F.regexp_replace(cut, rf"(?U){WS_CLASS}+$", ""), F.lit("…"))
    return F.when(F.length(title) <= max_len, title).otherwise(shortened)
