"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Pairs of close fingerprints are found by pigeonring filtering. The 64 bits form
a ring of ``4 d + 1`` segments, ``d`` being the largest distance. If two
fingerprints differ in at most ``d`` bits, the ring has a starting segment from
which every chain of ``l`` segments differs in at most ``l d / (4 d + 1)`` bits.
So four segments in a row agree (the key by which candidates meet), the chains
after them stay within their budgets (the filter), and only then is the whole
distance taken.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows
from ledgerscope.llm.components import connected_components
from ledgerscope.sources.tables import materialize

SEED = 42

# Groups of candidates up to this size are compared pair by pair. The members of
# larger ones meet at the fingerprints one bit away from them instead, which
# links the same ones with a fixed number of rows for each.
PAIRWISE_GROUP = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased, as a signed long.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    included. A shorter text is one shingle; one without words has hash 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is 16 hexadecimal digits. Documents whose fingerprints
    differ in at most ``max_distance`` (0 to 2) bits are linked;
    ``component_id`` is the smallest id that can be reached, itself included.
    Null and empty texts share fingerprint 0 and are linked like any other.
    Ids must be unique integers.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    prints = materialize(
        map_rows(docs.select(id_column, text_column),
                 lambda i, text: (i, fingerprint(text, shingle_words)), "id long, print long"),
        "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = distinct
    if max_distance:
        distinct = materialize(distinct, "distinct-fingerprints")
        found = connected_components(close_links(distinct, max_distance))
        groups = distinct.join(found, F.col("first_id") == F.col("node"), "left").select(
            "print", F.coalesce("component", "first_id").alias("first_id"))
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id of each group."""
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_distance)
    spare = groups.where(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(spare, id_column, "left_anti").select(docs.columns)


def _masks(max_distance: int) -> list[tuple[int, int]]:
    """For each starting segment: the bits of four segments, and of all but the last."""
    count = 4 * max_distance + 1
    edges = [64 * i // count for i in range(count + 1)]
    segments = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(count)]

    def chain(start: int, length: int) -> int:
        bits = sum(segments[(start + k) % count] for k in range(length))
        return bits - (1 << 64) if bits >> 63 else bits

    return [(chain(i, 4), chain(i, count - 1)) for i in range(count)]


def close_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all of ``distinct(print, first_id)`` within the distance.

    Every two fingerprints within ``max_distance`` are linked, directly or
    through others, and none beyond it unless through others.
    """
    masks = _masks(max_distance)
    keyed = distinct.select("print", "first_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("print").bitwiseAND(F.lit(key)).alias("key"),
                 F.lit(chain).alias("chain")) for i, (key, chain) in enumerate(masks)])).alias("at"))
    keyed = keyed.select("print", "first_id", "at.*")
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, ["start", "key"]), "shared-segments")

    small = shared.where(F.col("size") <= PAIRWISE_GROUP)
    other = small.select("start", "key", F.col("print").alias("other"), F.col("first_id").alias("b"))
    gap = F.col("print").bitwiseXOR(F.col("other"))
    # The longest chain before the full ring may differ in all but one of the bits.
    pairs = (small.join(other, ["start", "key"]).where("first_id < b")
             .where(F.bit_count(gap.bitwiseAND(F.col("chain"))) <= max_distance - 1)
             .where(F.bit_count(gap) <= max_distance)
             .select(F.col("first_id").alias("a"), "b"))

    large = shared.where(F.col("size") > PAIRWISE_GROUP).select("print", "first_id").distinct()
    return pairs.unionByName(_links_by_neighbours(large, max_distance))


def _links_by_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that share one as a neighbour.

    Two that differ in two bits have a common neighbour one bit from each; two
    that differ in one bit are neighbours. Each meets the smallest id there.
    """
    if max_distance == 1:
        # Only the lower of the two values one bit apart stands for their meeting place.
        def place(bit: Column, value: Column) -> Column:
            return F.struct(value.alias("place"), bit.alias("bit"))
        places = F.array(*[place(F.lit(i), F.col("print").bitwiseAND(F.lit(_flip_mask(i))))
                           for i in range(64)])
    else:
        places = F.array(*[F.struct(value.alias("place"), F.lit(0).alias("bit")) for value in (
            F.col("print"), *[F.col("print").bitwiseXOR(F.lit(_bit(i))) for i in range(64)])])
    met = prints.select("first_id", F.explode(places).alias("at")).select("first_id", "at.*")
    least = met.groupBy("place", "bit").agg(F.min("first_id").alias("b"), F.count("*").alias("n"))
    return (met.join(least.where("n > 1").drop("n"), ["place", "bit"])
            .where("first_id <> b").select(F.col("first_id").alias("a"), "b").distinct())


def _bit(i: int) -> int:
    return -(1 << 63) if i == 63 else 1 << i


def _flip_mask(i: int) -> int:
    return ~_bit(i)
