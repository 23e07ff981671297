"""Unicode folding helpers.

Spark SQL has no Unicode compatibility decomposition (NFKD), so the two folds
below run as Arrow-batched pandas UDFs. Each is a few lines of per-value work;
all surrounding logic stays in Spark expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _ascii_fold_one(s):
    if s is None:
        return None
    if s.isascii():
        return s
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


def _strip_marks_one(s):
    if s is None:
        return None
    if s.isascii():
        return s
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(T.StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """NFKD, then drop every non-ASCII character."""
    return s.map(_ascii_fold_one, na_action="ignore")


def slugify(name: Column) -> Column:
    """URL-safe slug: NFKD, ASCII only, lower case, runs of characters other
    than a-z and 0-9 become one '-', '-' trimmed from both ends, '' -> 'other'."""
    folded = F.lower(ascii_fold(name))
    dashed = F.regexp_replace(F.regexp_replace(folded, "[^a-z0-9]+", "-"), "^-+|-+$", "")
    return F.when(name.isNull(), F.lit(None)).when(dashed == "", F.lit("other")).otherwise(dashed)
