"""Encoding texts to token ids and storing them as grammar-compressed blocks.

A stored table holds one row per block of consecutive documents. Its ids are
compressed by Re-Pair: frequent pairs of neighbouring ids are replaced by new
symbols, again and again, and the pairs are kept as rules together with the
number of ids each symbol stands for. These lengths lead to any position
without decoding what comes before it.

Columns of a stored table:

* ``shard``, ``shard_start``: the partition that wrote the block, in the order
  of the documents, and the number of ids the shard holds before the block
* ``n_tokens``: ids in the block
* ``doc_ids``, ``doc_tokens``: its documents in order, and their numbers of ids
* ``base``: the first symbol that is not an id; symbol ``base + i`` is rule ``i``
* ``rules``: pairs of symbols, little-endian unsigned 32-bit
* ``lengths``: ids that each rule stands for, in the same form
* ``symbols``: the compressed sequence, in the same form
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscope.llm.batches import by_size

END_OF_DOCUMENT = 2

# Ids gathered before a block is compressed; a longer document is a block alone.
BLOCK_TOKENS = 1 << 20

# Text encoded at once: the more, the fewer of its words come again later.
ENCODED_BYTES = 4 << 20

# Pieces of text whose ids a Python worker remembers.
REMEMBERED_PIECES = 1_000_000

BLOCK_SCHEMA = ("shard int, shard_start long, n_tokens long, doc_ids array<long>, "
                "doc_tokens array<long>, base long, rules binary, lengths binary, symbols binary")

# Pieces that hold white space beside a leading line break, or nothing else.
_ODD_PIECE = re.compile(r"^\n?$|^[^\S\n]|.\s", re.DOTALL)


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    The byte-level vocabulary splits texts before every space or line break
    that precedes a visible character, and no token crosses such a point. So a
    word's ids are remembered by the word with the character before it. Texts
    with other white space are encoded in one go.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.line_break = self.whole("\n")
        self.known: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        # A piece is a word after a space, or a line break and the word after it.
        pieces = [("\n" + text).replace("\n", " \n").split(" ")[1:] if text else [] for text in texts]
        new = self._learn(set(chain.from_iterable(pieces)))
        encoded = [self._joined(text, own) for text, own in zip(texts, pieces)]
        if len(self.known) > REMEMBERED_PIECES:  # the common pieces came first and stay
            for piece in new:
                del self.known[piece]
        return encoded

    def _joined(self, text: str | None, pieces: list[str]) -> bytes:
        if not pieces:
            return b""
        try:
            return b"".join(map(self.known.__getitem__, pieces))[len(self.line_break):]
        except TypeError:  # a piece has no ids of its own
            return self.whole(text)

    def _learn(self, pieces: set[str]) -> list[str]:
        new = [piece for piece in pieces if piece not in self.known]
        plain = [piece for piece in new if not _ODD_PIECE.search(piece)]
        self.known.update(dict.fromkeys(new))
        for start in range(0, len(plain), 100):
            some = plain[start:start + 100]
            # One line for each, so that line breaks part their ids.
            lines = "\n".join(piece[1:] if piece[0] == "\n" else " " + piece for piece in some)
            ids = self.whole(lines)
            breaks = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_break, "<u4"))
            begins, ends = [0, *(breaks + 4).tolist()], [*breaks.tolist(), len(ids)]
            for piece, begin, end in zip(some, begins, ends):
                own = ids[begin:end]
                self.known[piece] = self.line_break + own if piece[0] == "\n" else own
        return new


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def compress(ids: np.ndarray, base: int, pairs_a_round: int = 8192,
             least: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: ``(rules, lengths, symbols)`` that stand for ``ids`` (all under ``base``).

    Each round replaces the pairs that occur most often, and where two replacements
    would overlap makes every other one, until no pair occurs ``least`` times. A rule
    takes the room of three symbols, so it pays from four replacements on.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths = [np.empty((0, 2), np.uint32)], np.ones(base, np.int64)
    exact, newest = False, 0
    while len(symbols) > least:
        left, right = symbols[:-1], symbols[1:]
        if not newest:
            # Pairs fall into slots. One in a slot of few pairs is rare itself.
            bits = 21 if exact else 18
            slots = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(32 - bits)
            counts = np.bincount(slots, minlength=1 << bits)
        if exact:
            # What has become frequent since a round that took all holds one of its symbols.
            places = np.flatnonzero((left >= newest) | (right >= newest) if newest else (counts >= least)[slots])
            own = np.unique(left[places].astype(np.uint64) << np.uint64(32) | right[places], return_inverse=True)[1]
            counts = np.bincount(own, minlength=1)
            bar = _bar(counts, pairs_a_round, least)
            common = (counts >= bar)[own]
            places, own = places[common], own[common]
        else:
            bar = _bar(counts, pairs_a_round, least)
            places = np.flatnonzero((counts >= bar)[slots])
            own = slots[places]
        size = len(counts)
        # One pair stands for each slot; others that fell into it have to wait.
        sample = np.zeros(size, np.int64)
        sample[own] = places
        same = (left[places] == left[sample[own]]) & (right[places] == right[sample[own]])
        places, own = places[same], own[same]
        frequent = np.flatnonzero(np.bincount(own, minlength=size) >= least)
        if not len(frequent):
            if exact and not newest:
                break
            exact, newest = True, 0  # frequent pairs may still hide in the slots of others
            continue
        number = np.full(size, -1)
        number[frequent] = np.arange(len(frequent)) + len(lengths)
        places, which = places[number[own] >= 0], number[own][number[own] >= 0]
        new = np.stack((left[sample[frequent]], right[sample[frequent]]), axis=1)
        # Of neighbouring places, take the first, third and so on of each run.
        begins = np.concatenate(([True], np.diff(places) != 1))
        index = np.arange(len(places))
        chosen = (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
        places, which = places[chosen], which[chosen]
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols[places] = which
        # Soon few frequent pairs are left but for those in the slots of others.
        exact = exact or len(places) < len(symbols) // 200
        newest = len(lengths) if exact and bar == least else 0
        symbols = symbols[kept]
        rules.append(new)
        lengths = np.concatenate((lengths, lengths[new].sum(axis=1)))
    return np.concatenate(rules), lengths[base:], symbols


def _bar(counts: np.ndarray, most: int, least: int) -> int:
    """How often a pair has to occur to be among the ``most`` commonest."""
    return max(least, int(np.partition(counts, -most)[-most]) if len(counts) > most else 0)


def expand(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, base: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from position ``start`` up to ``stop`` of a compressed sequence."""
    # What every symbol stands for, one after the other: first the ids, then the rules.
    meaning = np.arange(base + len(rules), dtype=np.int64)
    while (compound := meaning >= base).any():
        widths = 1 + compound
        heads = (np.cumsum(widths) - widths)[compound]
        pairs = rules[meaning[compound] - base]
        meaning = np.repeat(meaning, widths)
        meaning[heads], meaning[heads + 1] = pairs[:, 0], pairs[:, 1]
    sizes = np.concatenate((np.ones(base, np.int64), lengths.astype(np.int64)))
    begins = np.cumsum(sizes) - sizes

    ends = np.cumsum(sizes[symbols])
    stop = (int(ends[-1]) if len(ends) else 0) if stop is None else stop
    if start >= stop:
        return np.empty(0, np.uint32)
    first, last = np.searchsorted(ends, (start, stop - 1), side="right")
    wanted = symbols[first:last + 1]
    widths = sizes[wanted]
    heads = ends[first:last + 1] - widths
    positions = np.arange(heads[0], ends[last]) + np.repeat(begins[wanted] - heads, widths)
    return meaning.astype(np.uint32)[positions[start - heads[0]:stop - heads[0]]]


def token_blocks(docs: DataFrame, tokenizer: str, order: Column | str = "doc_id",
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The blocks to store for ``docs``, in ascending order of ``order``.

    ``tokenizer`` is the definition of a byte-level tokenizer (the content of
    its JSON file). Every document ends with id 2; a null or empty text is that
    id alone.
    """
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        shard, total = TaskContext.get().partitionId(), 0
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        names, counts, parts, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            rules, lengths, symbols = compress(np.frombuffer(b"".join(parts), "<u4"), vocabulary)
            row = {"shard": shard, "shard_start": total, "n_tokens": size, "doc_ids": names,
                   "doc_tokens": counts, "base": vocabulary, "rules": rules.astype("<u4").tobytes(),
                   "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_block_schema())

        for batch in batches:
            for some in by_size(batch, ENCODED_BYTES):
                for name, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    count = len(ids) // 4 + 1
                    if parts and size + count > BLOCK_TOKENS:
                        yield block()
                        total += size
                        names, counts, parts, size = [], [], [], 0
                    names.append(name)
                    counts.append(count)
                    parts += ids, end
                    size += count
        if parts:
            yield block()

    keyed = docs.select(F.col(id_column), F.col(text_column), F.struct(order).alias("place"))
    ordered = keyed.repartitionByRange("place").sortWithinPartitions("place")
    return ordered.select(id_column, text_column).mapInArrow(run, BLOCK_SCHEMA)


def _block_schema() -> pa.Schema:
    longs, octets = pa.list_(pa.int64()), pa.binary()
    return pa.schema({"shard": pa.int32(), "shard_start": pa.int64(), "n_tokens": pa.int64(),
                      "doc_ids": longs, "doc_tokens": longs, "base": pa.int64(),
                      "rules": octets, "lengths": octets, "symbols": octets})


def read_block(row: dict) -> np.ndarray:
    """All ids of one stored block."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return expand(rules, np.frombuffer(row["lengths"], "<u4"), np.frombuffer(row["symbols"], "<u4"),
                  row["base"])


def stored_documents(blocks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document of a stored table.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` is
    the checksum of its decoded ids.
    """
    schema = pa.schema({"shard": pa.int32(), "id": pa.int64(), "start": pa.int64(),
                        "n_tokens": pa.int64(), "ids_crc32": pa.int64()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                [row] = batch.slice(i, 1).to_pylist()
                octets = memoryview(read_block(row).astype("<u4").tobytes())
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(octets[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - sizes + row["shard_start"]), pa.array(sizes), pa.array(sums, pa.int64())],
                    schema=schema)

    documents = blocks.mapInArrow(run, "shard int, id long, start long, n_tokens long, ids_crc32 long")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    # One row per shard, so one task orders them all.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, "shard").select(
        F.col("id").alias(id_column), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
