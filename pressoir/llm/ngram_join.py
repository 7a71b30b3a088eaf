"""Similarity join of documents on their word 5-grams, with Bayesian pruning of candidates.

Documents with the same words are one class and take part once.  Classes that agree in a band of
their MinHash values are candidates.  Within a bucket of candidates the values are compared a few
at a time; a pair goes as soon as the posterior probability that its Jaccard similarity reaches
the threshold falls below a tolerance.  What is left is verified on the whole sets of 5-grams.

A bucket may hold thousands of near copies.  It is cut into blocks, and a task compares two blocks;
it returns the number of links of each document and a tree that connects the linked ones, never
the pairs.  A pair that meets in several buckets counts in its first common band alone.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import make_rows, text_bytes
from pressoir.llm.components import label_components
from pressoir.llm.words import find_words, hash_ranges, hash_windows, mix, sum_by_text
from pressoir.session import run_dir
from pressoir.sources.tables import read_table

NGRAM, BANDS, ROWS = 5, 16, 4
VALUES = BANDS * ROWS
#: Values compared before each look at the posterior probability.
STEP = 16
#: Documents in a block of a large bucket, about.
BLOCK = 256
#: Bits of the map that says which documents have candidates: 8 MB.
MAP_BITS = 1 << 26

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, VALUES + 1001, dtype=np.uint64)).astype(np.uint32)


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` MinHash values with which the similarity is at least
    ``threshold`` with a probability of ``tolerance`` or more, all similarities being equally
    likely beforehand."""
    n, total = compared + 1, 0.0
    for matches in range(n):
        total += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if total >= tolerance:
            return matches
    return compared


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 5-grams of all texts, the n + 1 offsets between texts, and a hash of each
    text's word sequence (two columns).  A shorter text is one gram; one without words has none."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes = hash_ranges(data, words.start, words.end)
    place = (np.arange(len(hashes)) - words.first[words.text]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    whole = np.stack([sum_by_text(mix(hashes + place + np.uint64(salt)).view(np.int64), words.first)
                      for salt in (0, 77)], 1)
    grams, at = hash_windows(words, hashes, NGRAM)
    short = np.flatnonzero((words.counts > 0) & (words.counts < NGRAM))
    text = np.concatenate([words.text[at], short])
    order = np.argsort(text, kind="stable")
    grams = np.concatenate([grams, mix(whole[short, 0].view(np.uint64))])[order]
    return grams, np.searchsorted(text[order], np.arange(len(offsets))), whole


def signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each text, all of which must have grams."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, VALUES), np.uint32)
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], offsets[:-1])
    return out


def _read_prints(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, VALUES)


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, hashes ``c1`` and ``c2`` of its words, and MinHash values ``print``, for every
    document with words."""
    def compute(rows: pa.RecordBatch) -> dict:
        grams, offsets, whole = ngrams(rows.column("text"))
        full = np.flatnonzero(np.diff(offsets))
        values = signatures(grams, np.append(offsets[full], len(grams))) if len(full) else ()
        return {"doc_id": rows.column("doc_id").take(pa.array(full)), "c1": whole[full, 0], "c2": whole[full, 1],
                "print": [v.tobytes() for v in values]}
    return make_rows(docs.select("doc_id", "text"), compute, "doc_id long, c1 long, c2 long, print binary")


def band_keys(classes: DataFrame) -> DataFrame:
    """``doc_id``, ``band`` and ``key`` (a hash of the band's values) per class and band."""
    def compute(rows: pa.RecordBatch) -> dict:
        values = _read_prints(rows.column("print")).astype(np.uint64).reshape(-1, BANDS, ROWS)
        key = np.zeros(values.shape[:2], np.uint64)
        for r in range(ROWS):
            key = mix(key + values[:, :, r] + np.uint64(1))
        return {"doc_id": np.repeat(rows.column("doc_id").to_numpy(), BANDS),
                "band": np.tile(np.arange(BANDS), len(key)), "key": key.ravel().view(np.int64)}
    return make_rows(classes.select("doc_id", "print"), compute, "doc_id long, band int, key long", text="print")


def candidates(keys: DataFrame) -> DataFrame:
    """``doc_id``, ``band`` and ``key`` of the buckets with two members or more.  Of buckets with
    the same members, the first band's alone."""
    buckets = (keys.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
                                               .alias("members")).where("n > 1"))
    first = buckets.groupBy("n", "members").agg(F.min(F.struct("band", "key")).alias("b")).select("b.band", "b.key", "n")
    return keys.join(first, ["band", "key"])


def maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` isn't in ``ids``, so that their texts need no
    shuffle.  Every task gets a map with a bit for each hashed id.  The map's size is fixed: beyond some
    ten million ids it lets more and more other rows through, which a join must remove anyway."""
    per_row = 8 * 4096  # what one bitmap of Spark's holds
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)).alias("_bit")
    maps = (ids.select(hashed).groupBy(F.expr(f"_bit div {per_row}").alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("_bit") % per_row).alias("_bits")))
    byte = F.expr(f"int(conv(hex(substring(_bits, int(_bit % {per_row} div 8) + 1, 1)), 16, 10))")
    return (docs.select("*", hashed).withColumn("_map", F.expr(f"_bit div {per_row}")).join(F.broadcast(maps), "_map")
            .where(F.getbit(byte, F.col("_bit") % 8) == 1).select(*docs.columns))


def deal_blocks(members: DataFrame) -> DataFrame:
    """One row per member and pair of blocks (``x`` <= ``y``) that its own block, ``block``, is in."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "key"), F.col("blocks")).cast("int"))
            .withColumn("other", other)
            .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}))


def linked_pairs(prints: np.ndarray, grams: list[np.ndarray], band: int, block: np.ndarray,
                 threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of two different blocks (or of one, if there is only one) whose first
    common band is ``band`` and whose Jaccard similarity is at least ``threshold``."""
    one = (block == block[0]).all()
    left = np.arange(len(block)) if one else np.flatnonzero(block == block.min())
    right = left if one else np.flatnonzero(block != block.min())
    head = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        head += prints[left, k][:, None] == prints[right, k]
    a, b = np.nonzero(head >= fewest_matches(STEP, threshold, tolerance))
    matches, a, b = head[a, b], left[a], right[b]
    if one:
        matches, a, b = matches[a < b], a[a < b], b[a < b]
    for start in range(STEP, VALUES, STEP):
        matches = matches + (prints[a, start:start + STEP] == prints[b, start:start + STEP]).sum(1)
        kept = matches >= fewest_matches(start + STEP, threshold, tolerance)
        matches, a, b = matches[kept], a[kept], b[kept]
    common = (prints[a].reshape(-1, BANDS, ROWS) == prints[b].reshape(-1, BANDS, ROWS)).all(2)
    own = common.argmax(1) == band
    a, b = a[own], b[own]
    used = np.unique(np.concatenate([a, b]))
    if not len(used):
        return a, b
    sizes = np.array([len(grams[i]) for i in used])
    codes = np.unique(np.concatenate([grams[i] for i in used]), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    a_at, b_at = np.searchsorted(used, a), np.searchsorted(used, b)
    mark, good = np.zeros(codes.max() + 1, bool), np.zeros(len(a), bool)
    for i in np.unique(a_at):
        mine = codes[starts[i]:starts[i] + sizes[i]]
        mark[mine] = True
        pairs = np.flatnonzero(a_at == i)
        shared = np.add.reduceat(mark[codes], starts, dtype=np.int64)[b_at[pairs]]
        mark[mine] = False
        good[pairs] = shared >= threshold * (sizes[i] + sizes[b_at[pairs]] - shared) - 1e-9
    return a[good], b[good]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the pairs connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_documents(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id of the documents that
    links connect with it), ``copy_of`` (the smallest id with the same words) and ``n_links``, the
    number of other documents with a Jaccard similarity of at least ``threshold``.

    Texts under five words are one gram.  Documents without words or without an id have no links
    and are classes of their own.  Rows that share an id and a text are copies of each other; of rows
    that share an id but not the text, one is compared with other documents.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngram-join")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    prints = written(fingerprint(known), "prints")
    first = prints.groupBy("c1", "c2").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"))
    leaders = prints.join(first, ["c1", "c2"]).where("doc_id = copy_of")
    classes = written(leaders.groupBy("doc_id").agg(F.min(F.struct("c1", "copies", "print")).alias("c"))
                      .select("doc_id", "c.c1", "c.copies", "c.print"), "classes")
    members = written(deal_blocks(candidates(band_keys(classes))), "members")
    texts = maybe_among(known, members)
    payload = (members.join(classes, "doc_id").join(texts.join(members.select("doc_id").distinct(), "doc_id"), "doc_id")
               .select("band", "key", "x", "y", "block", "doc_id", "c1", "copies", "print", "text"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        columns = {c: group[c].combine_chunks() for c in group.column_names}
        ids, block = columns["doc_id"].to_numpy(), columns["block"].to_numpy()
        copies, x, y = columns["copies"].to_numpy(), columns["x"][0].as_py(), columns["y"][0].as_py()
        none = result.empty_table()
        if len(ids) < 2 or x != y and (block == block[0]).all():
            return none
        grams, offsets, whole = ngrams(columns["text"])
        if len(np.unique(ids)) < len(ids):  # an id with several rows: one with the text of its class
            right = np.flatnonzero(whole[:, 0] == columns["c1"].to_numpy())
            return compare(group.take(right[np.unique(ids[right], return_index=True)[1]]))
        sets = [np.unique(grams[s:e]) for s, e in zip(offsets, offsets[1:])]
        a, b = linked_pairs(_read_prints(columns["print"]), sets, columns["band"][0].as_py(), block, threshold, tolerance)
        if not len(a):
            return none
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        return pa.table([ids[linked], ids[_roots(len(ids), a, b)[linked]], links[linked].astype(np.int64)], schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])
    links = written(payload.groupBy("band", "key", "x", "y").applyInArrow(compare, "doc_id long, root long, links long"),
                    "links")
    labels = label_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), folder)
    totals = (first.join(links.groupBy("doc_id").agg(F.sum("links").alias("links")), F.col("copy_of") == F.col("doc_id"),
                         "left").drop("doc_id").join(labels, F.col("copy_of") == F.col("node"), "left")
              .select("c1", "c2", "copy_of", F.coalesce("label", "copy_of").alias("class_id"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    found = prints.join(totals, ["c1", "c2"]).select("doc_id", "class_id", "copy_of", "n_links")
    rest = docs.where(F.col("doc_id").isNull() | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return found.union(rest.select("doc_id", "doc_id", "doc_id", F.lit(0).cast("long")))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of every stored document, at a similarity of 0.8."""
    return similar_documents(read_table(spark, base, "documents"))
