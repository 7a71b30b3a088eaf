"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Where a token of each tokenizer ends at the same byte, the two are linked, and the text is cut into
groups there.  How often a pair of ids is linked in the whole corpus tells how far a link can be
trusted, for instance to carry embeddings from one vocabulary to the other.

Pairs are counted with an inverted index.  Documents are numbered in ranges, and for each pair and
range there are bitmaps: one of the documents that hold the pair, and more planes for the binary
digits of how often they hold it beyond once.  Ranges don't overlap, so the popcounts of a pair's
merged bitmaps are the sums over its ranges.  The bitmaps then carry each pair's count back to the
documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import make_rows, text_bytes
from pressoir.llm.token_ids import read_spec
from pressoir.llm.words import sum_by_text
from pressoir.session import run_dir

#: Bytes of text whose documents share a range.
RANGE_BYTES = 4 << 20
#: Most pieces that are encoded as one text.
JOINED = 500

_SPACE = "\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Neither tokenizer has a token over the end of a piece: a piece ends before white space that follows
#: something else, but for a carriage return, with which tokens do end.
PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:\\r[{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")


def _flat(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings one after the other, their starts and their lengths."""
    size = np.fromiter(map(len, values), np.int64, len(values))
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum(size) - size, size


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``data`` from each of ``start`` on, as far as ``size`` says, one after the other."""
    at = np.cumsum(size) - size
    return data[np.repeat(start - at, size) + np.arange(size.sum())]


class Vocabulary:
    """The bytes of each id."""

    def __init__(self, tokens: list[bytes]):
        self.data, self.start, self.size = _flat(tokens)

    def spells(self, ids: np.ndarray, count: np.ndarray, data: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ids of each piece (``count`` of them) are spelt as the piece itself."""
        spelt = sum_by_text(self.size[ids], np.concatenate([[0], np.cumsum(count)]))
        same = spelt == size
        some, own = np.repeat(same, count), np.repeat(same, size)
        ids = ids[some]
        equal = _gather(self.data, self.start[ids], self.size[ids]) == data[own]
        same[same] = sum_by_text(~equal, np.concatenate([[0], np.cumsum(size[same])])) == 0
        return same


def _encode_pieces(pieces: list[str], size: np.ndarray, encode: Callable[[list[str]], list[list[int]]],
                   vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``pieces`` (``size`` bytes each) in turn, and how many each has.

    Up to ``JOINED`` pieces are encoded as one text and told apart by the lengths of their tokens.  Where
    these don't add up, as for letters that a tokenizer replaces, each piece is encoded alone.
    """
    closes = np.fromiter((p[-1].isspace() for p in pieces), bool, len(pieces))  # white space would join the next piece
    closes[JOINED - 1::JOINED] = closes[-1] = True
    until = np.flatnonzero(closes) + 1
    spans = list(zip([0, *until[:-1].tolist()], until.tolist()))
    ids, count = [], []
    for found, (a, b) in zip(encode(["".join(pieces[a:b]) for a, b in spans]), spans):
        own, ends = np.array(found, np.int64), np.cumsum(size[a:b])
        reached = np.concatenate([[0], np.cumsum(vocabulary.size[own])])
        n = np.searchsorted(reached, ends)
        if reached[-1] == ends[-1] and (reached[n] == ends).all():
            count.append(np.diff(n, prepend=0))
        else:
            alone = encode(pieces[a:b])
            own = np.fromiter(chain.from_iterable(alone), np.int64)
            count.append(np.fromiter(map(len, alone), np.int64, len(alone)))
        ids.append(own)
    return np.concatenate(ids), np.concatenate(count)


def _bytes_of_letters() -> dict[str, int]:
    """The letters by which byte-level tokenizers write bytes: printable Latin ones stand for
    themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairEncoder:
    """Encodes each different piece of a task's texts once with both tokenizers and links the tokens.

    The first is a byte-level one (``tokenizers``, JSON), the second a ``sentencepiece`` model that
    marks the start of a text by a space.
    """

    MOST_PIECES = 150_000  # the table starts anew beyond that, to bound its memory

    def __init__(self, spec: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a = Tokenizer.from_str(spec)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        letters, b = _bytes_of_letters(), self._b
        self._tokens_a = Vocabulary([bytes(map(letters.__getitem__, self._a.id_to_token(i)))
                                     for i in range(self._a.get_vocab_size())])
        self._tokens_b = Vocabulary([bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                                     b.id_to_piece(i).replace("\u2581", " ").encode() for i in range(b.get_piece_size())])
        self._written = Vocabulary([b"%d," % i for i in range(max(self._a.get_vocab_size(), b.get_piece_size()))])
        self._lead = len(b.encode("x"))
        self._clear()

    def _clear(self) -> None:
        self._known, self._text = {}, []
        self._figures = np.empty((0, 4), np.int64)  # tokens of each tokenizer, links, whether it can be spelt
        self._first, self._pairs = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode and link new pieces."""
        data, _, size = _flat([p.encode() for p in pieces])
        first = lambda texts: [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # An x before a text keeps the model from adding a space of its own to it.
        second = lambda texts: [ids[self._lead:] for ids in self._b.encode(["x" + t for t in texts], num_threads=1)]
        ids, count = zip(_encode_pieces(pieces, size, first, self._tokens_a), _encode_pieces(pieces, size, second, self._tokens_b))
        good = self._tokens_a.spells(ids[0], count[0], data, size) & self._tokens_b.spells(ids[1], count[1], data, size)
        a, b = (i[np.repeat(good, n)] for i, n in zip(ids, count))
        n_a, n_b = (n * good for n in count)

        ends_a, ends_b = np.cumsum(self._tokens_a.size[a]), np.cumsum(self._tokens_b.size[b])
        at = np.searchsorted(ends_b, ends_a)
        closes_a = ends_b[at] == ends_a if len(a) else np.zeros(0, bool)
        link_a, link_b = np.flatnonzero(closes_a), at[closes_a]
        closes_b = np.zeros(len(b), bool)
        closes_b[link_b] = True
        n_links = sum_by_text(closes_a, np.concatenate([[0], np.cumsum(n_a)]))

        # Write the groups: those tokens of a group that the first tokenizer has, then the second's.
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        place_a = np.arange(len(a)) + np.concatenate([[0], link_b + 1])[group_a]
        place_b = np.arange(len(b)) + (link_a + 1)[group_b] if len(b) else np.arange(0)
        token, mark = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        token[place_a], token[place_b] = a, b
        mark[place_a], mark[place_b] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
        length = self._written.size[token]
        written = _gather(self._written.data, self._written.start[token], length)
        written[np.cumsum(length) - 1] = mark
        until = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        written = written.tobytes()

        self._known.update(zip(pieces, range(len(self._text), len(self._text) + len(pieces))))
        self._text += [written[i:j] for i, j in zip(until[:-1], until[1:])]
        self._figures = np.concatenate([self._figures, np.stack([n_a, n_b, n_links, good], 1)])
        self._first = np.concatenate([self._first, len(self._pairs) + np.cumsum(n_links) - n_links])
        self._pairs = np.concatenate([self._pairs, a[link_a] << 16 | b[link_b]])

    def link(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text: tokens of each tokenizer and links, and the digest of its groups; then the
        linked pairs of all texts in turn, each ``first id << 16 | second id``."""
        if len(self._known) > self.MOST_PIECES:
            self._clear()
        pieces = [PIECE.findall(" " + t) if t else [] for t in texts.to_pylist()]
        new = [p for p in dict.fromkeys(chain.from_iterable(pieces)) if p not in self._known]
        if new:
            self._learn(new)
        entry = np.fromiter(map(self._known.__getitem__, chain.from_iterable(pieces)), np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        good = sum_by_text(1 - self._figures[entry, 3], offsets) == 0
        figures = np.stack([sum_by_text(self._figures[entry, i], offsets) for i in range(3)], 1) * good[:, None]
        digests = [hashlib.sha256(b"".join(map(self._text.__getitem__, entry[i:j]))[:-1]).hexdigest() if g and j > i else ""
                   for i, j, g in zip(offsets[:-1], offsets[1:], good)]
        entry = entry[np.repeat(good, np.diff(offsets))]
        return figures, digests, _gather(self._pairs, self._first[entry], self._figures[entry, 2])


@lru_cache(maxsize=1)
def pair_encoder(spec: str, model: bytes) -> PairEncoder:
    """The encoder of this Python worker, which keeps its table from task to task."""
    return PairEncoder(spec, model)


def pack_bitmaps(slot: np.ndarray, ones: np.ndarray, width: int) -> pa.Array:
    """Bitmaps of ``width`` bytes with ``ones`` bits each, set at ``slot``; those with few bits are
    kept as lists of 32-bit slots instead, which are always shorter than ``width``."""
    dense = 4 * ones >= width
    size = np.where(dense, width, 4 * ones)
    start = np.cumsum(size) - size
    out = np.empty(size.sum(), np.uint8)
    of = np.repeat(np.arange(len(ones)), ones)
    listed = ~dense[of]
    out[np.repeat(~dense, size)] = slot[listed].astype("<u4").view(np.uint8)
    bits = np.zeros((dense.sum(), 8 * width), np.uint8)
    bits[(np.cumsum(dense) - 1)[of[~listed]], slot[~listed]] = 1
    out[np.repeat(dense, size)] = np.packbits(bits, axis=1, bitorder="little").ravel()
    return pa.Array.from_buffers(pa.binary(), len(ones), [None, pa.py_buffer(np.append(start, len(out)).astype(np.int32)), pa.py_buffer(out)])


def read_bitmaps(bitmaps: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The set slots of all ``bitmaps``, and the bitmap that each belongs to."""
    data, offsets = text_bytes(bitmaps)
    size = np.diff(offsets)
    dense = size == width
    listed = data[np.repeat(~dense, size)].view("<u4").astype(np.int64)
    row, slot = np.nonzero(np.unpackbits(data[np.repeat(dense, size)].reshape(-1, width), axis=1, bitorder="little"))
    return (np.concatenate([listed, slot]),
            np.concatenate([np.repeat(np.flatnonzero(~dense), size[~dense] // 4), np.flatnonzero(dense)[row]]))


def _width(documents: int) -> int:
    return (documents + 7) // 8


def _index(spec: str, model: bytes):
    def run(rows: pa.RecordBatch) -> dict:
        """One row for each document of the slice, then the bitmaps of its pairs."""
        n = len(rows)
        figures, digests, pairs = pair_encoder(spec, model).link(rows.column("text"))
        held, times = np.unique(pairs * n + np.repeat(np.arange(n), figures[:, 2]), return_counts=True)
        pair, slot = np.divmod(held, n)
        parts = []
        for plane in range(1 + int(times.max(initial=1) - 1).bit_length()):
            some = (times - 1) >> (plane - 1) & 1 == 1 if plane else np.ones(len(held), bool)
            ids, ones = np.unique(pair[some], return_counts=True)
            parts.append((ids, np.full(len(ids), plane), ones, pack_bitmaps(slot[some], ones, _width(n))))
        ids, plane, ones = (np.concatenate([p[i] for p in parts]) for i in range(3))
        none, most = pa.nulls(len(ids)), pa.nulls(n)
        both = lambda first, then, kind: pa.concat_arrays([pa.array(first).cast(kind), pa.array(then).cast(kind)])
        numbers = [both(figures[:, i], none, pa.int64()) for i in range(3)]
        return {"range": np.full(n + len(ids), rows.column("row")[0].as_py()), "documents": np.full(n + len(ids), n),
                "slot": both(np.arange(n), none, pa.int64()), "doc_id": both(rows.column("doc_id"), none, rows.column("doc_id").type),
                "n_a": numbers[0], "n_b": numbers[1], "n_links": numbers[2], "groups_sha256": both(digests, none, pa.string()),
                "pair": both(most, ids, pa.int64()), "plane": both(most, plane, pa.int64()), "ones": both(most, ones, pa.int64()),
                "bitmap": pa.concat_arrays([most.cast(pa.binary()), *(p[3] for p in parts)])}
    return run


def _hand_back(table: pa.Table) -> pa.Table:
    """Sums over each document's links in one range: their pairs' counts, and how many are best."""
    n = table.column("documents")[0].as_py()
    slot, row = read_bitmaps(table.column("bitmap").combine_chunks(), _width(n))
    plane, links, best = (table.column(c).to_numpy() for c in ("plane", "links", "best"))
    times = np.where(plane > 0, 1 << np.maximum(plane - 1, 0), 1)
    sums = np.zeros((2, n), np.int64)
    np.add.at(sums[0], slot, (times * links)[row])
    np.add.at(sums[1], slot, (times * best)[row])
    return pa.table({"range": np.full(n, table.column("range")[0].as_py()), "slot": np.arange(n), "count_sum": sums[0], "n_best": sums[1]})


def index_links(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The written index of ``docs`` (``doc_id, text``) for the tokenizer files ``first`` (JSON, byte
    level) and ``second`` (sentencepiece): rows of documents, with ``slot``, and of bitmaps, with ``pair``."""
    with open(second, "rb") as file:
        model = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    fields = (f"range long, documents long, slot long, doc_id {kind}, n_a long, n_b long, n_links long, groups_sha256 string,"
              " pair long, plane long, ones long, bitmap binary")
    folder = run_dir(docs.sparkSession, "token-links")
    make_rows(rows, _index(read_spec(first), model), fields, size=RANGE_BYTES).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def linked_pairs(index: DataFrame) -> DataFrame:
    """Each linked pair of ids: ``a``, ``b``, in how many documents and how often it is linked, and
    whether no other ``a`` is linked to ``b`` more often."""
    times = F.when(F.col("plane") > 0, F.expr("shiftleft(1L, int(plane - 1))")).otherwise(1)
    pairs = index.where("pair IS NOT NULL").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("ones"))).alias("documents"), F.sum(F.col("ones") * times).alias("links"))
    pairs = pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFF))
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("pair", F.shiftright("pair", 16).alias("a"), "b", "documents", "links",
                                        (F.col("links") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How each document's tokens line up between two tokenizers, and how common its links are.

    ``doc_id``, tokens of each tokenizer (``n_a``, ``n_b``), ``n_groups`` between common ends,
    ``n_links`` (one at the end of each group), ``n_best`` of them with the most frequent partner of
    their second id, ``count_sum`` of their pairs' counts, and ``groups_sha256``, the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``.

    A space is put before each text.  Texts that are NULL, empty or not spelt byte for byte by both
    tokenizers have no tokens: zeros and an empty digest.  Repeated rows and ids count and return as
    often as they occur.  A text of any length is one document of its range.
    """
    index = index_links(docs, first, second)
    counts = linked_pairs(index).select("pair", "links", F.col("best").cast("long").alias("best"))
    bitmaps = index.where("pair IS NOT NULL").select("range", "documents", "pair", "plane", "bitmap").join(counts, "pair")
    sums = bitmaps.drop("pair").groupBy("range").applyInArrow(_hand_back, "range long, slot long, count_sum long, n_best long")
    found = index.where("pair IS NULL").select("range", "slot", "doc_id", "n_a", "n_b", "n_links", "groups_sha256")
    return found.join(sums, ["range", "slot"], "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """``align_documents`` over the stored documents, with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` from the folder ``tokenizers`` (by default the one that TOKENIZER_DIR names)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
