"""Judging URLs by lists of hosts and paths, through a cascade of Bloom filters.

A rule such as ``example.net/en/`` covers the host, its subdomains and every
path that starts with the rule's. A URL can only be covered by the rules its
own host endings and path beginnings spell, so looking it up means asking for a
few keys. The first filter of a cascade holds the listed keys, the second those
keys of the corpus that the first wrongly lets through, the third the listed
ones that the second lets through, and so on until none is left. For the keys
of this corpus the answer is therefore exact, though only the filters travel to
the tasks, and not the list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows
from ledgerscope.sources.tables import materialize

# Largest first filter sent to the tasks; longer lists are applied in several passes.
FILTER_BYTES = 64 << 20

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Both are empty if the URL is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    cut = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    return host.translate(_LOWER), slash + path


@dataclass(frozen=True)
class Shape:
    """What the rules look like: keys of another shape need no lookup."""
    longest_host: int
    path_lengths: tuple[int, ...]

    def keys(self, host: str, path: str) -> Iterator[str]:
        """Every rule that would cover the URL."""
        start = max(0, len(host) - self.longest_host - 1)
        if start:  # whole labels only
            start = host.find(".", start) + 1 or len(host)
        while start < len(host):
            for length in self.path_lengths:
                if length <= len(path):
                    yield host[start:] + path[:length]
            start = host.find(".", start) + 1 or len(host)


@dataclass(frozen=True)
class BloomFilter:
    bits: bytes
    size: int
    hashes: int
    seed: int

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in _positions(key, self.size, self.hashes, self.seed))


def _positions(key: str, size: int, hashes: int, seed: int) -> list[int]:
    low, high = divmod(xxhash.xxh3_128_intdigest(key, seed), 1 << 64)
    return [(low + i * (high | 1)) % size for i in range(hashes)]


def in_cascade(filters: list[BloomFilter], key: str) -> bool:
    """Membership: decided by the first filter that does not hold the key."""
    for level, each in enumerate(filters):
        if key not in each:
            return level % 2 == 1
    return len(filters) % 2 == 1


def build_filter(keys: DataFrame, n: int, false_rate: float, seed: int) -> BloomFilter:
    """The Bloom filter of ``keys(key)``; tasks merge their bits before the driver takes them."""
    hashes = max(1, round(-math.log2(false_rate)))
    size = max(64, math.ceil(n * hashes / math.log(2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.array([p for key in batch.column(0).to_pylist()
                               for p in _positions(key, size, hashes, seed)], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places >> 3), pa.array(1 << (places & 7))], ["place", "bit"])

    octets = (keys.select("key").mapInArrow(run, "place long, bit long")
              .groupBy("place").agg(F.bit_or("bit").alias("octet")).toArrow())
    bits = np.zeros(size // 8 + 1, np.uint8)
    bits[octets["place"].to_numpy()] = octets["octet"].to_numpy()
    return BloomFilter(bits.tobytes(), size, hashes, seed)


def build_cascade(listed: DataFrame, n_listed: int, universe: DataFrame, n_universe: int,
                  keys_of: Callable[..., Iterator[str]]) -> list[BloomFilter]:
    """Filters that tell the ``listed(key)`` from all other keys of the universe.

    ``keys_of`` gives the keys that a row of ``universe`` asks for. The first
    filter lets about as many keys through as are listed, so the size of the
    cascade follows the list and grows only with the logarithm of the corpus.
    """
    if not n_listed:
        return []
    rate = min(0.5, n_listed / max(1, n_universe))
    first = build_filter(listed, n_listed, rate, seed=0)
    passed = map_rows(universe, lambda *row: ([k for k in keys_of(*row) if k in first],), "keys array<string>")
    passed = passed.select(F.explode("keys").alias("key")).distinct()
    passed = materialize(passed.join(listed.select("key", F.lit(True).alias("listed")).distinct(), "key", "left")
                         .select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "filter-passed")
    filters = [first]
    for level in count(1):
        # The keys that so far get the wrong answer.
        is_listed, known = level % 2 == 0, list(filters)
        wrong = map_rows(passed.where(F.col("listed") == is_listed).select("key"),
                         lambda key, known=known: (key if all(key in f for f in known) else None,), "key string")
        wrong = wrong.where("key is not null")
        n = wrong.count()
        if not n:
            return filters
        filters.append(build_filter(wrong, n, 0.5, seed=level))


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every URL.

    ``rules(rule, verdict)`` holds distinct rules, each a lower-case host and a
    path joined, with verdict ``block`` or ``allow``. The longest rule that
    covers a URL decides; URLs without one get a null rule and ``otherwise``.
    Null URLs and those without ``://`` have an empty host and path.
    """
    id_type = urls.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, host string, path string, rule string, verdict string"
    parts = map_rows(urls.select(id_column, url_column), lambda i, url: (i, *host_and_path(url), None, None), schema)
    rules = rules.select(F.col("rule").alias("key"), "verdict").where("key is not null")
    host_length = F.when(F.instr("key", "/") > 0, F.instr("key", "/") - 1).otherwise(F.length("key"))
    n_rules, longest, lengths = rules.agg(
        F.count("*"), F.max(host_length), F.array_sort(F.collect_set(F.length("key") - host_length))).first()
    if n_rules:
        shape = Shape(longest, tuple(lengths))
        hosts = materialize(parts.select("host", "path"), "url-parts")
        n_universe = hosts.count() * len(lengths) * 4
        bits = 1.5 * max(1.0, math.log2(max(2, n_universe / n_rules)))
        passes = math.ceil(n_rules * bits / 8 / FILTER_BYTES)
        for part in range(passes):
            some = rules.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == part)
            cascades = {}
            for verdict in ("block", "allow"):
                listed = some.where(F.col("verdict") == verdict)
                cascades[verdict] = build_cascade(listed, listed.count(), hosts, n_universe, shape.keys)
            parts = map_rows(parts, _judge(shape, cascades), schema)
    return parts.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def _judge(shape: Shape, cascades: dict[str, list[BloomFilter]]) -> Callable[..., tuple]:
    def judged(page, host, path, rule, verdict):
        for key in shape.keys(host, path):
            if rule is None or len(key) > len(rule):
                for name, filters in cascades.items():
                    if filters and in_cascade(filters, key):
                        rule, verdict = key, name
        return page, host, path, rule, verdict
    return judged
