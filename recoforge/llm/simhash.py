"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Bit i is set if it is set in more than half of the
XXH64 hashes of the text's word shingles. Two fingerprints are linked if at
most ``max_bits`` bits differ. To find such pairs, fingerprints are cut into
segments: of two linked fingerprints, some segment differs in at most
``max_bits // segments`` bits. Each fingerprint looks up the small Hamming ball
around each of its segments in the table of all segments, and complete
distances decide.

Copies share a fingerprint and enter the search once. Null and empty texts have
the fingerprint 0 and are linked like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.llm.buffers import WHITE_SPACE, append_by_text, byte_table, runs, text_buffer
from recoforge.operators.components import connected_components
from recoforge.operators.ranking import materialize

SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """Fingerprints of all texts; A-Z is lower-cased and white space counts as one space."""
    from xxhash import xxh64_intdigest

    data, offsets = text_buffer(texts)
    starts, ends, first = runs(~byte_table(WHITE_SPACE)[data], offsets)
    sizes = ends - starts
    # the words of the slice, each followed by one space
    ends = np.cumsum(sizes + 1)
    keep = np.repeat(starts - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1] if len(ends) else 0)
    joined = data[np.minimum(keep, max(len(data) - 1, 0))]
    joined[ends - 1] = 32
    text = joined.tobytes().translate(_LOWER)
    starts, ends = (ends - sizes - 1), ends - 1
    count = np.diff(first)
    shingles = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    at = np.repeat(first[:-1], shingles) + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(at + words, np.repeat(first[1:], shingles)) - 1
    hashes = np.fromiter((xxh64_intdigest(text[i:j], SEED) for i, j in zip(starts[at].tolist(), ends[last].tolist())),
                         dtype=">u8", count=len(at))
    edge = np.append(0, np.cumsum(shingles)).tolist()
    octets = hashes.view(np.uint8).reshape(-1, 8)
    sums = np.array([np.unpackbits(octets[a:b], axis=1).sum(0, dtype=np.int64) for a, b in zip(edge, edge[1:])]).reshape(-1, 64)
    bits = 2 * sums > shingles[:, None]
    return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a long) to every document."""
    field = T.StructField("fingerprint", T.LongType())
    return append_by_text(docs, text, [field], lambda: lambda texts: [_fingerprints(texts, words)], limit=1 << 20)


def links(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``max_bits`` bits."""
    width = 64 // segments
    radius = max_bits // segments
    ball = [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
    table = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*[
                 F.shiftrightunsigned("fingerprint", width * s).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]))
                 .alias("segment", "value")))
    table = materialize(table)
    probes = table.select(F.col("fingerprint").alias("a"), "segment",
                          F.explode(F.transform(F.array(*[F.lit(m).cast("long") for m in ball]),
                                                lambda m: m.bitwiseXOR(F.col("value")))).alias("value"))
    return (probes.join(table.withColumnRenamed("fingerprint", "b"), ["segment", "value"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def components(prints: DataFrame, id: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """Add ``component_id``: the smallest id that a chain of links reaches, a row's own included.

    ``prints`` is read several times and should be stored or cheap. A
    component without any id has a null ``component_id``.
    """
    joined = connected_components(links(prints, max_bits))
    lowest = prints.groupBy("fingerprint").agg(F.min(id).alias("lowest"))
    lowest = lowest.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    lowest = materialize(lowest.select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")))
    named = lowest.join(lowest.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """Keep one document of each component: the one with the smallest id, and of repeated rows one.

    Documents without an id stay only if their component has no document with
    one. Texts move once; all decisions are made on fingerprints and ids.
    """
    content = F.xxhash64(text)
    rows = materialize(fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), words=words)
                       .select("id", F.xxhash64("text").alias("content"), "fingerprint"))
    grouped = components(rows, "id", max_bits)
    # struct order: the smallest id first, then the smallest content hash
    best = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "content"))
    group = F.coalesce("component_id", "fingerprint")
    kept = materialize(grouped.groupBy(F.col("component_id").isNull().alias("none"), group.alias("group")).agg(best.alias("best"))
                       .select(F.col("best.id").alias("_id"), F.col("best.content").alias("_content")))
    copies = (rows.groupBy("id", "content").count().where("count > 1")
              .select(F.col("id").alias("_id"), F.col("content").alias("_content")))
    match = lambda t: F.col(id).eqNullSafe(t["_id"]) & (content == t["_content"])
    stay = docs.join(kept.hint("shuffle_hash"), match(kept), "left_semi")
    if copies.isEmpty():
        return stay
    copies = materialize(copies)
    single = stay.join(copies.hint("shuffle_hash"), match(copies), "left_anti")
    return single.union(stay.join(copies.hint("shuffle_hash"), match(copies), "left_semi").dropDuplicates([id, text]))
