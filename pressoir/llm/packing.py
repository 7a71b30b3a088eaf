"""Packing token pieces into as few sequences of a fixed length as possible.

Linear grouping: the many large pieces are dealt into a few groups of equal number by length, each
rounded up to its longest piece, so that only a few sizes are left; a length as frequent as a whole
group is one by itself.  A linear program says how often to use each combination of these sizes so
that the sequences are fewest.  Then the pieces themselves take the places.  The few that whole
numbers leave over, and after them the small pieces, go each into the tightest space that holds it.

Which pieces have the same length does not matter to the plan.  So it is made from the number of
pieces per length alone, at most as many numbers as a sequence has tokens, and costs the same for
any number of documents.  It says, per length, which piece (by its rank among those of that length)
goes where; Spark ranks the pieces and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressoir.llm.batches import make_rows
from pressoir.llm.token_ids import read_spec, word_encoder
from pressoir.session import run_dir
from pressoir.sources.tables import read_table

#: Ranks are given within parts of about so many pieces of one length.
PART_ROWS = 1000
_RANK_BITS = 44
#: Numbers of groups to plan with, and the share of a sequence (one in so many) up to which pieces are small.
#: Many groups lose less by rounding; few leave less over.  Which suits best depends on the lengths.
SETTINGS = [(12, 5), (48, 5), (100, 4), (200, 3)]


def fewest_sequences(uses: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often to use each combination, fractions allowed, to place the ``wanted`` pieces of each
    size in the fewest sequences.  A row of ``uses`` has a combination's pieces of each size; each
    size alone must be among them.  Simplex method: the combination that saves most comes in, or after
    a step without gain the first that saves any (Bland's rule), which keeps it from going in circles."""
    share, alone = wanted / wanted.sum(), np.flatnonzero(uses.sum(1) == 1)
    basis, gained = alone[np.argsort(uses[alone].argmax(1))], True
    while True:
        chosen = uses[basis].T
        times = np.linalg.solve(chosen, share)
        worth = uses @ np.linalg.solve(chosen.T, np.ones(len(share)))
        if worth.max() <= 1 + 1e-9:
            break
        new = worth.argmax() if gained else (worth > 1 + 1e-9).argmax()
        change = np.linalg.solve(chosen, uses[new])
        falling = np.flatnonzero(change > 1e-9)
        lasts = times[falling] / change[falling]
        first = falling[lasts <= lasts.min() + 1e-13]
        basis[first[basis[first].argmin()]] = new
        gained = lasts.min() > 1e-13
    out = np.zeros(len(uses))
    out[basis] = times * wanted.sum()
    return out


class Plan:
    """Places for pieces known by length and number; ``places`` holds rows of (length, first
    rank, first sequence, offset), each for consecutive ranks in consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 12, small: int = 5):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int]] = []
        self._left = {length: n for length, n in counts.items() if n}
        self._used = dict.fromkeys(self._left, 0)
        self._spaces: list[int] = []  # sorted; each with its runs of equally full sequences
        self._runs: dict[int, list[tuple[int, int]]] = {}
        self._place_large(groups, capacity // small)
        self._place_rest()

    def _take(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.places.append((length, self._used[length], sequence, offset))
        self._used[length] += n
        self._left[length] -= n

    def _free(self, space: int, sequence: int, n: int) -> None:
        if space not in self._runs:
            insort(self._spaces, space)
            self._runs[space] = []
        self._runs[space].append((sequence, n))

    def _place_large(self, groups: int, small: int) -> None:
        lengths = sorted((x for x in self._left if x > small), reverse=True)
        total = sum(self._left[x] for x in lengths)
        if not total:
            return
        dealt, seen = {}, 0
        for length in lengths:
            frequent = self._left[length] * groups >= total
            dealt.setdefault((seen * groups // total, frequent), []).append(length)
            seen += self._left[length]
        members = list(dealt.values())
        sizes = [m[0] for m in members]
        fits = [c for k in range(1, self.capacity // (small + 1) + 1)
                for c in combinations_with_replacement(range(len(sizes)), k)
                if sum(sizes[g] for g in c) <= self.capacity]
        fits.sort(key=lambda c: (-sum(sizes[g] for g in c), c))
        uses = np.array([[c.count(g) for g in range(len(sizes))] for c in fits], float)
        wanted = np.array([sum(self._left[x] for x in m) for m in members], float)
        for chosen, times in zip(fits, fewest_sequences(uses, wanted)):
            most = min(sum(self._left[x] for x in members[g]) // chosen.count(g) for g in chosen)
            self._fill([members[g] for g in chosen], min(int(times + 1e-6), most))

    def _fill(self, slots: list[list[int]], times: int) -> None:
        """Give ``times`` new sequences a piece from each slot's group, longest first; in every
        second slot shortest first, so that long pieces meet short ones."""
        while times:
            lengths = []
            for k, slot in enumerate(slots):
                lengths.append(next(x for x in (slot, slot[::-1])[k % 2] if self._left[x] > lengths.count(x)))
            n = min([times, *(self._left[x] // lengths.count(x) for x in lengths)])
            offset = 0
            for length in lengths:
                self._take(length, n, self.sequences, offset)
                offset += length
            self._free(self.capacity - offset, self.sequences, n)
            self.sequences += n
            times -= n

    def _place_rest(self) -> None:
        for length in sorted(self._left, reverse=True):
            while n := self._left[length]:
                at = bisect_left(self._spaces, length)
                if at == len(self._spaces):
                    new = -(-n // (self.capacity // length))
                    self._free(self.capacity, self.sequences, new)
                    self.sequences += new
                    continue
                space = self._spaces[at]
                sequence, free = self._runs[space].pop()
                if not self._runs[space]:
                    del self._runs[space], self._spaces[at]
                used = min(n, free)
                self._take(length, used, sequence, self.capacity - space)
                if space > length:
                    self._free(space - length, sequence, used)
                if free > used:
                    self._free(space, sequence + used, free - used)


def best_plan(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences among those of all ``SETTINGS``; the first that needs no more
    than the tokens fill ends the search."""
    best, fewest = None, -(-sum(length * n for length, n in counts.items()) // capacity)
    for groups, small in SETTINGS:
        plan = Plan(counts, capacity, groups, small)
        if best is None or plan.sequences < best.sequences:
            best = plan
        if best.sequences == fewest:
            break
    return best


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every text's ids with ``end_id`` after them, cut every ``capacity`` ids: ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit)."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def compute(rows: pa.RecordBatch) -> dict:
        ids, offsets = word_encoder(spec.value, end_id).encode(rows.column("text"))
        n = -(-np.diff(offsets) // capacity)
        doc = np.repeat(np.arange(len(n)), n)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
        first = offsets[doc] + piece * capacity
        last = np.minimum(first + capacity, offsets[doc + 1])
        raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
        return {"doc_id": rows.column("doc_id").take(pa.array(doc)), "piece": piece, "start": piece * capacity,
                "length": last - first, "ids_crc32": [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first, last)]}

    return make_rows(docs.select("doc_id", "text"), compute,
                     "doc_id long, piece int, start long, length long, ids_crc32 long", size=4 << 20)


def rank_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, among the pieces of the same length.

    A frequent length is split by hash into parts of bounded size, ranked one by one.
    """
    many = pieces.groupBy("length").agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("_parts"))
    parted = pieces.join(F.broadcast(many), "length").withColumn("_part", part)  # a row per length
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32"))
    return (parted.withColumn("rank", inside - 1).join(starts, ["length", "_part"])
            .withColumn("rank", F.col("rank") + F.col("_start")).drop("_part", "_parts", "_start"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token pieces of all ``docs`` with ``sequence_id`` and ``offset``.

    Only documents of more than ``capacity`` ids are cut.  NULL and empty texts are one piece
    holding the end id; repeated rows are packed once each; an empty table gives no rows.
    """
    path = f"{run_dir(docs.sparkSession, 'packing')}/pieces"
    made = token_pieces(docs, tokenizer, capacity, end_id)
    columns = made.columns
    made.write.parquet(path)
    pieces = docs.sparkSession.read.schema(made.schema).parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = np.array(sorted(best_plan(counts, capacity).places), np.int64).reshape(-1, 4)
    keys = (places[:, 0] << _RANK_BITS) + places[:, 1]

    def look_up(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << _RANK_BITS) + rank, "right") - 1
            found = {"sequence_id": places[at, 2] + rank - places[at, 1], "offset": places[at, 3]}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *map(pa.array, found.values())],
                                             [*columns, *found])

    return rank_by_length(pieces).mapInArrow(
        look_up, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in made.schema)
        + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of 4096 tokens.  ``tokenizer`` defaults to
    ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base, "documents"), tokenizer)
