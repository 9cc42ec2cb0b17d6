"""Score texts with a context-tree-weighting language model over bytes.

Every byte is predicted bit by bit. For each bit there is a tree of contexts,
the up to ``DEPTH`` bytes before; each context estimates the bit from its own
counts (Krichevsky-Trofimov), and the estimates of all depths are mixed with
the weights that context-tree weighting gives them. The model is learned from
the training documents and then held fixed.

How it is spread out: documents are dealt into blocks by id. A block reports
each distinct context-and-byte once, however often it occurs, these counts are
summed over all blocks, trees are built in parallel by their two nearest
context bytes, and each block gets back the values of exactly what occurs in
it. No task or broadcast holds the whole model.

A text is scored as its words in lower case (A-Z), each followed by one space,
then an end mark; a null text as an empty one. Repeated rows are scored alike.
Without training documents every estimate is one half per bit. Beside the
model's score stands a plain word-frequency score as a yardstick. Words are
matched by their 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fold_of, read_table, stored
from encore.llm.words import chunks

DEPTH = 5
#: Bytes of text in a block; small inputs are cut finer so that all cores have work.
BLOCK_BYTES = 24 << 20
LEAST_BLOCK_BYTES = 4 << 20
#: Bytes of text worked on at once: each takes about forty bytes of memory then.
CHUNK_BYTES = 1 << 19
#: The contexts of a tree's top, up to this depth, are few enough for every task: at most 256**2 of them.
TOP_DEPTH = 2
END = b"\n"
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class Stream:
    """Texts as one array of bytes, with the contexts of every byte and a hash of every word."""

    def __init__(self, texts: pa.Array, depth: int = DEPTH):
        lower = [(x.as_py() or b"").translate(LOWER).split() for x in texts.cast(pa.binary())]
        streams = [b" ".join(words) + b" " + END if words else END for words in lower]
        self.words = np.array([len(words) for words in lower])
        self.size = np.array([len(s) for s in streams])
        joined = (END * depth).join([b"", *streams])
        data = np.frombuffer(joined, np.uint8)
        # Eight bytes from each position on: the low ones are its context, the nearest in the highest place, then comes the byte.
        windows = np.ndarray(len(data) - depth, "<u8", joined + bytes(8), strides=(1,)).astype(np.int64)
        inside = np.ones(len(data), dtype=bool)
        first = np.cumsum(self.size + depth) - self.size
        for back in range(1, depth + 1):
            inside[first - back] = False
        #: Each byte's ``depth`` preceding bytes, the nearest first, then the byte itself.
        windows = windows[inside[depth:]]
        self.codes = (windows & (1 << 8 * depth) - 1) << 8 | (windows >> 8 * depth & 255)
        self.hashes = word_hashes(data[inside])

    def summed(self, by_byte: np.ndarray) -> np.ndarray:
        """Sum per text of a value per byte."""
        return np.add.reduceat(by_byte, np.cumsum(self.size) - self.size)

    def word_owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.words)), self.words)


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(0).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, modulo 2**64."""
    steps = np.full((2, size), _BASE, dtype=np.uint64)
    steps[1] = pow(_BASE, -1, 1 << 64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit polynomial hash of each word that ends with a space; end marks stand outside words."""
    ends = np.flatnonzero(data == 32)
    if not len(ends):
        return np.zeros(0, dtype=np.int64)
    marks = np.flatnonzero(data == END[0])
    starts = np.r_[0, ends[:-1] + 1]
    starts += data[starts] == END[0]
    while (again := data[starts] == END[0]).any():  # empty texts in between
        starts += again
    powers, inverse = _powers(1 << max(20, len(data).bit_length()))
    values = _BYTE_VALUES[data] * powers[: len(data)]
    values[marks] = 0
    upto = np.r_[np.uint64(0), np.cumsum(values)]
    return ((upto[ends] - upto[starts]) * inverse[starts]).view(np.int64)


class Lookup:
    """Values by distinct integer keys, for looking up many keys that are all known."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.tables = keys, values, []
        left, bits = np.arange(len(keys)), max(4, min(22, int(4 * len(keys)).bit_length()))
        while len(left):
            factor = np.int64(_BASE + 2 * len(self.tables) * 0x5851F42D4C957F2D & (1 << 62) - 1 | 1)
            table = np.zeros(1 << bits, dtype=np.int32)
            slot = self._slot(keys[left], factor, bits)
            table[slot] = left
            self.tables.append((factor, bits, table))
            left = left[table[slot] != left]

    @staticmethod
    def _slot(keys: np.ndarray, factor: np.int64, bits: int) -> np.ndarray:
        return (keys * factor).view(np.uint64) >> np.uint64(64 - bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(0)
        factor, bits, table = self.tables[0]
        place = table[self._slot(keys, factor, bits)]
        left = np.flatnonzero(self.keys[place] != keys)
        for factor, bits, table in self.tables[1:]:
            found = table[self._slot(keys[left], factor, bits)]
            place[left] = found
            left = left[self.keys[found] != keys[left]]
        return self.values[place]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    far = x + 4
    series = 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    return (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Level:
    """The contexts of one depth for one bit: counts, weighted probability, and each code's place among them."""

    def __init__(self, keys: np.ndarray, ones: np.ndarray, count: np.ndarray):
        self.keys, self.place = np.unique(keys, return_inverse=True)
        self.total = np.bincount(self.place, count, len(self.keys))
        self.ones = np.bincount(self.place, ones, len(self.keys))

    def weigh(self, deeper: np.ndarray | None) -> None:
        """``deeper``: summed log probability of the contexts below; none at the greatest depth."""
        own = log_estimate(self.total - self.ones, self.ones)
        self.log_weighted = own if deeper is None else np.logaddexp(own, deeper) - np.log(2)
        self.stay = np.ones(len(own)) if deeper is None else np.exp(own - np.log(2) - self.log_weighted)

    def mix(self, bit: np.ndarray, deeper: np.ndarray | None, seen: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each code's bit from here down; a context never seen adds nothing to the one above it."""
        total, ones, stay = self.total[self.place], self.ones[self.place], self.stay[self.place]
        own = (np.where(bit, ones, total - ones) + 0.5) / (total + 1)
        return (own if deeper is None else np.where(seen, stay * own + (1 - stay) * deeper, own)), total > 0


def _context(codes: np.ndarray, used: int, depth: int) -> np.ndarray:
    return codes >> 8 * (depth + 1 - used) if used else np.zeros_like(codes)


def grow(codes: np.ndarray, count: np.ndarray, top: pa.Table | None = None, depth: int = DEPTH) -> pa.Table:
    """Build the trees over distinct codes with their counts.

    Without ``top``, returns the contexts at ``TOP_DEPTH`` (key, total, ones,
    log_weighted) that the trees' common top is made of. With all of those
    as ``top``, returns the log10 probability (value) of each code (key).
    """
    result, score = [], np.zeros(len(codes))
    symbol = codes & 255
    for number in range(8):
        node, bit = 1 << number | symbol >> (8 - number), symbol >> (7 - number) & 1
        levels: list[Level] = []
        for used in range(depth, TOP_DEPTH - 1, -1):
            level = Level(_context(codes, used, depth) << 8 | node, bit * count, count)
            if levels:
                parent = np.zeros(len(levels[-1].keys), dtype=np.int64)
                parent[levels[-1].place] = level.place
                level.weigh(np.bincount(parent, levels[-1].log_weighted, len(level.keys)))
            else:
                level.weigh(None)
            levels.append(level)
        if top is None:
            last = levels[-1]
            result.append(pa.table({"key": last.keys, "total": last.total, "ones": last.ones, "log_weighted": last.log_weighted}))
            continue
        chance, seen = None, None
        for level in levels:
            mixed, here = level.mix(bit, chance, seen)
            chance, seen = mixed, here if seen is None else here | seen
        score += np.log10(_with_top(top, codes, node, bit, chance, seen, depth))
    return pa.concat_tables(result) if top is None else pa.table({"key": codes, "value": score})


def _with_top(top: dict[str, np.ndarray], codes, node, bit, chance, seen, depth):
    """Mix in the contexts nearer than ``TOP_DEPTH``, from tables by (context byte, node)."""
    for used in (1, 0):
        place = (_context(codes, used, depth) << 8 | node) if used else node
        total, ones, stay = (top[f"{name}{used}"][place] for name in ("total", "ones", "stay"))
        own = (np.where(bit, ones, total - ones) + 0.5) / (total + 1)
        chance = np.where(seen, stay * own + (1 - stay) * chance, own)
        seen = seen | (total > 0)
    return chance


def top_of(contexts: pa.Table) -> dict[str, np.ndarray]:
    """Counts and weights of the contexts of no and of one byte, from all those of two bytes."""
    key, below = contexts["key"].to_numpy(), contexts["log_weighted"].to_numpy()
    total, ones, tables = contexts["total"].to_numpy(), contexts["ones"].to_numpy(), {}
    for used, size in ((1, 1 << 16), (0, 1 << 8)):
        key = key >> 16 << 8 | key & 255 if used else key & 255
        total, ones, below = (np.bincount(key, x, size) for x in (total, ones, below))
        own = log_estimate(total - ones, ones)
        weighted = np.logaddexp(own, below) - np.log(2)
        tables |= {f"total{used}": total, f"ones{used}": ones, f"stay{used}": np.exp(own - np.log(2) - weighted)}
        key, below = np.arange(size), weighted
    return tables


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts with their summed counts; ``parts`` is emptied on the way to save memory."""
    keys, count = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.argsort(keys)
    keys, count = keys[order], count[order]
    del order
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(count, first) if len(first) else count


def _block_counts(table: pa.Table) -> pa.Table:
    """Distinct words and byte contexts of a block, with how often each occurs in its training documents."""
    found: dict[bool, list] = {True: [], False: []}
    for batch in chunks(table.to_batches(), limit=CHUNK_BYTES):
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        stream = Stream(batch.column("text"))
        for is_word, keys, lengths in ((True, stream.hashes, stream.words), (False, stream.codes, stream.size)):
            learned = np.repeat(training, lengths)
            found[is_word].append(np.unique(keys[learned], return_counts=True))
            other = np.unique(keys[~learned])
            found[is_word].append((other, np.zeros(len(other), dtype=np.int64)))
            if len(found[is_word]) >= 16:
                found[is_word].append(_counted(found[is_word]))
    block = table["block"][0].as_py()
    parts = []
    for is_word, lists in found.items():
        keys, count = _counted(lists)
        parts.append(pa.table({"block": pa.array(np.full(len(keys), block, np.int32)), "word": pa.array(np.full(len(keys), is_word)), "key": keys, "count": count}))
    return pa.concat_tables(parts)


def _fit(totals: DataFrame) -> DataFrame:
    """key and value (log10 probability) of every byte context in ``totals`` (key, count)."""
    by_tree = totals.select("key", "count").repartition(F.shiftright("key", 8 * (DEPTH + 1 - TOP_DEPTH)))

    def run(batches, top=None):
        rows = pa.Table.from_batches(batches, schema=pa.schema([("key", pa.int64()), ("count", pa.int64())]))
        yield from grow(rows["key"].to_numpy(), rows["count"].to_numpy(), top).to_batches()

    top = top_of(by_tree.mapInArrow(run, "key long, total double, ones double, log_weighted double").toArrow())
    return by_tree.mapInArrow(lambda batches: run(batches, top), "key long, value double")


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every document of (doc_id, text), learning from those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score; both scores are log10 probabilities of the whole text.
    """
    spark = documents.sparkSession
    size, training = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.when(~held_out, 1))).first()
    blocks = max(1, -(-size // BLOCK_BYTES), min(-(-size // LEAST_BLOCK_BYTES), spark.sparkContext.defaultParallelism))
    dealt = documents.select("doc_id", "text", held_out.alias("held_out"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    units = stored(dealt.groupBy("block").applyInArrow(_block_counts, "block int, word boolean, key long, count long"))
    totals = stored(units.groupBy("word", "key").agg(F.sum("count").alias("count")))
    words = totals.where("word")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    tokens, distinct = tokens + training, distinct + (training > 0)
    values = words.select("word", "key", F.col("count").cast("double").alias("value")).unionByName(
        _fit(totals.where("not word")).select(F.lit(False).alias("word"), "key", "value")
    )
    known = units.select("block", "word", "key").join(values, ["word", "key"])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        is_word = found["word"].combine_chunks()
        word_count, chance = (Lookup(found["key"].filter(own).to_numpy(), found["value"].filter(own).to_numpy()) for own in (is_word, pc.invert(is_word)))
        frequency = lambda count: np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))
        parts = []
        for batch in chunks(texts.to_batches(), limit=CHUNK_BYTES):
            rows = batch.num_rows
            stream = Stream(batch.column("text"))
            count, owner = word_count(stream.hashes), stream.word_owner()
            parts.append(
                pa.table({
                    "doc_id": batch.column("doc_id"),
                    "held_out": batch.column("held_out"),
                    "n_tokens": stream.words + 1,
                    "n_known": np.bincount(owner[count > 0], minlength=rows) + int(training > 0),
                    "train_tokens": np.full(rows, tokens, dtype=np.int64),
                    "base_score": np.bincount(owner, frequency(count), rows) + frequency(training),
                    "score": stream.summed(chance(stream.codes)),
                })
            )
        return pa.concat_tables(parts)

    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; every tenth fold is held out from learning."""
    return score_texts(read_table(spark, root, "documents"), fold_of(F.col("doc_id"), 10) == 0)
