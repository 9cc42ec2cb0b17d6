"""Encode texts into the pieces of a SentencePiece vocabulary, with the N best segmentations, and decode them.

The pieces that fit each place of a text form a lattice. A forward Viterbi pass
gives the best score up to every position. These scores are exact heuristics
for an A* search that walks the lattice backwards, so it meets the N best
segmentations in order. Pieces never reach from a word into the space after it,
so each distinct word of a batch is solved once; a text's N best segmentations
combine those of the few words whose second choice costs least.

The same ids always decode to exactly the original text: what no piece covers
is spelt in byte pieces. A null text counts as empty and has no pieces.
Repeated rows get equal results. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from encore.llm.common import read_table
from encore.llm.words import chunks

MODEL_FILE = "piece_bpe_32k.model"
SEGMENTATIONS = 3
SPACE_MARK = "▁"
UNITS = re.compile(r"\n| *[^ \n]+| +")
_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 2 << 20

Path = tuple[float, tuple[int, ...]]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


@dataclass
class Vocabulary:
    """Pieces as bytes, and per piece length the sorted hashes of texts that are, or begin, a piece."""

    spelling: list[bytes]
    byte_ids: np.ndarray
    byte_score: float
    known: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    begun: list[np.ndarray]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file. Merge ranks, as BPE models store them, become log probabilities by Zipf's law."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        is_byte = [model.is_byte(i) for i in range(size)]
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not special[i] and not is_byte[i]]
        score = np.array([model.get_score(i) for i in range(size)])
        if (score[plain] == np.round(score[plain])).all():
            score = -np.log1p(np.maximum(0, -score)) - np.log(np.log1p(size))
        spelling = [b"" if special[i] else bytes([int(p[1:-1], 16)]) if is_byte[i] else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        byte_ids = np.zeros(256, dtype=np.int32)
        for i in np.flatnonzero(is_byte):
            byte_ids[spelling[i][0]] = i
        longest = max(len(pieces[i]) for i in plain)
        known, begun = [], []
        for length in range(1, longest + 1):
            of_length = np.array([i for i in plain if len(pieces[i]) == length], dtype=np.int32)
            hashes = _hash_rows([pieces[i] for i in of_length], length)
            order = np.argsort(hashes)
            known.append((hashes[order], of_length[order], score[of_length[order]]))
            begun.append(np.unique(_hash_rows([pieces[i][:length] for i in plain if len(pieces[i]) > length], length)))
        return cls(spelling, byte_ids, float(score[plain].min()) - 10, known, begun)


def _hash_rows(texts: list[str], length: int) -> np.ndarray:
    codes = np.frombuffer("".join(texts).replace(SPACE_MARK, " ").encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)
    hashes = np.zeros(len(codes), dtype=np.uint64)
    for k in range(length):
        hashes = (hashes + codes[:, k] + np.uint64(1)) * _BASE
    return hashes


class Lattice:
    """All pieces that fit distinct units of text; each unit has one node more than characters."""

    def __init__(self, units: list[str], vocabulary: Vocabulary):
        self.units, self.vocabulary = units, vocabulary
        self.length = np.array([len(u) for u in units], dtype=np.int64)
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
        offset = _ranges(np.zeros(len(units), np.int64), self.length)
        self.first = np.cumsum(self.length + 1) - self.length - 1
        node = np.repeat(self.first, self.length) + offset
        left = np.repeat(self.length, self.length) - offset
        arcs, alive, hashes = [], np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        for size, ((known, ids, score), begun) in enumerate(zip(vocabulary.known, vocabulary.begun), 1):
            hashes = (hashes + codes[alive + size - 1] + np.uint64(1)) * _BASE
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(len(hashes), int)
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
            arcs.append((alive[hit], np.full(hit.sum(), size), ids[place[hit]], score[place[hit]]))
            if size == 1:  # characters without a piece are spelt in bytes: id -1
                bare = alive[~hit]
                spelt = 1 + (codes[bare] >= 0x80) + (codes[bare] >= 0x800) + (codes[bare] >= 0x10000)
                arcs.append((bare, np.ones(len(bare), int), np.full(len(bare), -1), spelt * vocabulary.byte_score))
            place = np.minimum(np.searchsorted(begun, hashes), max(0, len(begun) - 1))
            on = (begun[place] == hashes if len(begun) else np.zeros(len(hashes), dtype=bool)) & (left[alive] > size)
            alive, hashes = alive[on], hashes[on]
        start, size, ids, score = (np.concatenate(x) for x in zip(*arcs))
        order = np.lexsort((-size, start, offset[start]))
        self.start, self.stop = node[start[order]], node[start[order]] + size[order]
        self.ids, self.score = ids[order].astype(np.int32), score[order]
        steps = offset[start[order]]
        self.steps = np.searchsorted(steps, np.arange((steps.max() if len(steps) else -1) + 2))
        self._forward()

    def _forward(self) -> None:
        nodes = int((self.length + 1).sum())
        self.best, self.back = np.full(nodes, -np.inf), np.full(nodes, -1, dtype=np.int64)
        self.best[self.first] = 0
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            reached = self.best[self.start[a:b]] + self.score[a:b]
            stop = self.stop[a:b]
            better = np.flatnonzero(reached > self.best[stop])
            self.best[stop[better]] = reached[better]
            self.back[stop[better]] = a + better

    def second_choice_costs(self) -> np.ndarray:
        """How much each unit's second best segmentation scores below its best; infinite if there is none."""
        rest = np.full(len(self.best), -np.inf)
        rest[self.first + self.length] = 0
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            onward = self.score[a:b] + rest[self.stop[a:b]]
            heads = np.flatnonzero(np.r_[True, self.start[a + 1 : b] != self.start[a : b - 1]])
            rest[self.start[a:b][heads]] = np.maximum.reduceat(onward, heads)
        through = self.best[self.start] + self.score + rest[self.stop]
        through[self.best_arcs()[0]] = -np.inf
        unit = np.searchsorted(self.first, self.start, "right") - 1
        second = np.full(len(self.units), -np.inf)
        np.maximum.at(second, unit, through)
        return self.best[self.first + self.length] - second

    def best_arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """Arcs of every unit's best segmentation, unit by unit, and their number per unit."""
        at, unit, found = self.first + self.length, np.arange(len(self.units)), []
        while len(at):
            arc = self.back[at]
            on = arc >= 0
            arc, unit = arc[on], unit[on]
            found.append((unit, arc))
            at = self.start[arc]
        units, arcs = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
        order = np.lexsort((self.start[arcs], units))
        return arcs[order], np.bincount(units, minlength=len(self.units))

    def spelt(self, arcs: np.ndarray, unit: int) -> tuple[int, ...]:
        """Ids of a unit's arcs, with byte pieces where no piece fits."""
        ids: list[int] = []
        for arc in arcs:
            if self.ids[arc] >= 0:
                ids.append(int(self.ids[arc]))
            else:
                ids += self.vocabulary.byte_ids[list(self.units[unit][self.start[arc] - self.first[unit]].encode())].tolist()
        return tuple(ids)

    def best_paths(self, unit: int, count: int) -> list[Path]:
        """The unit's ``count`` best segmentations (score, ids) by A* from its end to its start."""
        first, last = int(self.first[unit]), int(self.first[unit] + self.length[unit])
        if not hasattr(self, "into"):
            self.by_stop = np.argsort(self.stop, kind="stable")
            self.into = np.searchsorted(self.stop[self.by_stop], np.arange(len(self.best) + 1))
        found, order = [], 0
        queue = [(-self.best[last], 0, 0.0, last, None)]
        while queue and len(found) < count:
            _, _, passed, node, path = heapq.heappop(queue)
            if node == first:
                arcs = []
                while path:
                    arc, path = path
                    arcs.append(arc)
                found.append((float(passed), self.spelt(arcs, unit)))
                continue
            for arc in self.by_stop[self.into[node] : self.into[node + 1]].tolist():
                order += 1
                so_far = passed + self.score[arc]
                heapq.heappush(queue, (-(so_far + self.best[self.start[arc]]), order, so_far, int(self.start[arc]), (arc, path)))
        return found


def _cheapest_choices(options: list[list[Path]], count: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``count`` cheapest ways to choose one path per place: loss against the best, and the number chosen in each place."""
    start = (0,) * len(options)
    queue, seen, found = [(0.0, start)], {start}, []
    while queue and len(found) < count:
        loss, chosen = heapq.heappop(queue)
        found.append((loss, chosen))
        for k, number in enumerate(chosen):
            if number + 1 < len(options[k]):
                following = (*chosen[:k], number + 1, *chosen[k + 1 :])
                if following not in seen:
                    seen.add(following)
                    heapq.heappush(queue, (loss + options[k][number][0] - options[k][number + 1][0], following))
    return found


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, segmentations: int = SEGMENTATIONS) -> tuple[pa.Array, np.ndarray, list[list[dict]]]:
    """Best ids and score of each text, and its further segmentations as changes to the best one.

    An alternative holds its score and, for each changed word, the place in
    the best ids, how many of them to leave out, and the ids to put there.
    """
    numbers: dict[str, int] = {}
    owned = [[numbers.setdefault(u, len(numbers)) for u in UNITS.findall(" " + x)] if x else [] for x in texts.to_pylist()]
    counts = np.array([len(x) for x in owned], dtype=np.int64)
    codes = np.fromiter((u for x in owned for u in x), np.int64, counts.sum())
    lattice = Lattice(list(numbers), vocabulary)
    arcs, per_unit = lattice.best_arcs()
    bytewise = lattice.ids[arcs] < 0
    size = np.ones(len(arcs), dtype=np.int64)
    data = [lattice.units[u][lattice.start[a] - lattice.first[u]].encode() for a, u in zip(arcs[bytewise], np.repeat(np.arange(len(per_unit)), per_unit)[bytewise])]
    size[bytewise] = [len(d) for d in data]
    ids = np.repeat(lattice.ids[arcs], size)
    ids[ids < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
    total = np.r_[0, np.cumsum(size)]
    stop = np.cumsum(per_unit)
    start, length = total[stop - per_unit], total[stop] - total[stop - per_unit]
    flat = ids[_ranges(start[codes], length[codes])]
    places = np.r_[0, np.cumsum(length[codes])]
    ends = np.cumsum(counts)
    result = pa.ListArray.from_arrays(pa.array(places[np.r_[0, ends]], pa.int32()), pa.array(flat, pa.int32()))
    unit_score = lattice.best[lattice.first + lattice.length]
    running = np.r_[0, np.cumsum(unit_score[codes])]
    scores = running[ends] - running[ends - counts]
    if segmentations < 2:
        return result, scores, [[] for _ in owned]
    cost, paths, further = lattice.second_choice_costs()[codes], {}, []
    for end, count, score in zip(ends, counts, scores):
        losses = cost[end - count : end]
        edge = np.partition(losses, segmentations - 2)[segmentations - 2] if count >= segmentations else np.inf
        near = np.flatnonzero((losses <= edge) & np.isfinite(losses))
        near = near[np.lexsort((near, losses[near]))][: segmentations - 1] + end - count
        for unit in codes[near]:
            if unit not in paths:
                paths[unit] = lattice.best_paths(unit, segmentations)
        choices = _cheapest_choices([paths[u] for u in codes[near]], segmentations)[1:]
        base = places[end - count]
        further.append([
            {
                "score": float(score - loss),
                "changes": [{"at": int(places[k] - base), "drop": int(length[codes[k]]), "ids": list(paths[codes[k]][c][1])} for k, c in sorted(zip(near, chosen)) if c],
            }
            for loss, chosen in choices
        ])
    return result, scores, further


def changed(ids: list[int], changes: list[dict]) -> list[int]:
    """The ids of an alternative segmentation."""
    for change in sorted(changes, key=lambda c: -c["at"]):
        ids = ids[: change["at"]] + list(change["ids"]) + ids[change["at"] + change["drop"] :]
    return ids


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Texts of lists of ids; null and empty lists give empty texts."""
    spelling = np.frombuffer(b"".join(vocabulary.spelling), np.uint8)
    size = np.array([len(s) for s in vocabulary.spelling])
    start = np.cumsum(size) - size
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    data = spelling[_ranges(start[flat], size[flat])]
    upto = np.r_[0, np.cumsum(size[flat])]
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.r_[0, upto[np.cumsum(counts)]]
    texts = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return pc.utf8_slice_codeunits(texts, 1)  # the space put before every text


ENCODED = "ids array<int>, score double, alternatives array<struct<score:double,changes:array<struct<at:int,drop:int,ids:array<int>>>>>"
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, segmentations: int = SEGMENTATIONS) -> DataFrame:
    """doc_id, ids, score, alternatives and whether decoding restores the text, for documents of (doc_id, text)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            ids, scores, further = encode_texts(texts, vocabulary, segmentations)
            restored = pc.equal(decode_ids(ids, vocabulary), texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(scores), pa.array(further, _ALTERNATIVES), restored], ["doc_id", "ids", "score", "alternatives", "restored"]
            )

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id long, {ENCODED}, restored boolean")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Pieces of all documents with their three best segmentations."""
    return encode_documents(read_table(spark, root, "documents"), Vocabulary.load(model_file or default_model()))
