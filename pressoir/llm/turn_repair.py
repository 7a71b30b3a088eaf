"""Repair of chat turns: the cheapest edits that give every conversation a sound order of roles.

A sound conversation is empty, or alternates ``user`` and ``assistant`` from user to assistant, with
one ``system`` turn allowed before them.  Turns may be kept, given the role user or assistant (3),
deleted (4), and empty ones inserted anywhere (3).  Blank turns and repeats of an earlier turn must
go; a turn that breaks off, if it stays, costs 3 more.

Costs to the end of a conversation follow from those one turn later, as in the Viterbi algorithm run
backwards.  Long conversations are cut into chunks that run at the same time (rank convergence;
Maleki et al., PPoPP 2014): a chunk starts from a guess of the costs behind it, and runs again only
when the chunk behind it ends on costs that differ from the guess by more than a constant.  Only
codes of turns take part in this, one character for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressoir.llm.batches import make_rows, text_bytes, with_matches
from pressoir.operators.ordering import positions_within
from pressoir.session import run_dir

RELABEL, DELETE, INSERT, BROKEN = 3, 4, 3, 3
#: Turns in a chunk.
CHUNK = 16_384

#: States of the repaired conversation so far: nothing, then the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The next turn that relabelling or inserting may give in each state.
_NEXT = [USER, USER, ASSISTANT, USER]
#: Costs of ending a conversation in each state, by inserting what is missing.
END = np.array([0, 2 * INSERT, INSERT, 0])
_TAIL = ["", "II", "I", ""]
_FAR = 1 << 20
#: Codes of turns: first letter of the role (``o``: any other), upper case if the turn breaks off,
#: and ``x`` for one that must go.
CODES = "suaoSUAOx"


def _edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """All useful ways past a turn: the edits' initials, the state behind them and their cost,
    in the order of the initials."""
    ways = [("D", state, DELETE)]
    if code != "x":
        at, spent = state, ""
        while len(spent) < 3:
            cost = INSERT * len(spent) + BROKEN * code.isupper()
            role = code.lower()
            if (role == "s" and at == START) or role == "sua"[_NEXT[at] - 1]:
                ways.append((spent + "K", SYSTEM if role == "s" else _NEXT[at], cost))
            ways.append((spent + "R", _NEXT[at], cost + RELABEL))
            at, spent = _NEXT[at], spent + "I"
    return sorted(ways)


_MOST = max(len(_edits(c, s)) for c, s in product(CODES, range(4)))
_TEXT = np.full((len(CODES), 4, _MOST), "", object)
_TO = np.zeros((len(CODES), 4, _MOST), np.int64)
_COST = np.full((len(CODES), 4, _MOST), _FAR, np.int64)
for _c, _s in product(range(len(CODES)), range(4)):
    for _i, _way in enumerate(_edits(CODES[_c], _s)):
        _TEXT[_c, _s, _i], _TO[_c, _s, _i], _COST[_c, _s, _i] = _way
_CODE_OF = np.zeros(256, np.int64)
_CODE_OF[np.frombuffer(CODES.encode(), np.uint8)] = np.arange(len(CODES))


class Chunks:
    """Chunks of codes side by side, longest first, so that one numpy step serves all of them."""

    def __init__(self, codes: pa.Array):
        data, offsets = text_bytes(codes)
        self.codes, self.first, self.size = _CODE_OF[data], offsets[:-1], np.diff(offsets)
        self.order = np.argsort(-self.size, kind="stable")

    def _running(self, step: int) -> np.ndarray:
        """The chunks with more than ``step`` turns."""
        return self.order[:np.searchsorted(-self.size[self.order], -step)]

    def costs(self, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least costs to the end in each state: before every chunk, and behind every turn, given
        those ``behind`` every chunk."""
        now, after = behind.astype(np.int64), np.zeros((len(self.codes), 4), np.int64)
        for step in range(self.size.max(initial=0)):
            some = self._running(step)
            at = self.first[some] + self.size[some] - 1 - step
            after[at] = now[some]
            code = self.codes[at]
            now[some] = (_COST[code] + now[some][np.arange(len(some))[:, None, None], _TO[code]]).min(axis=2)
        return now, after

    def trace(self, after: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow the cheapest edits, those with the least initials among equals, from ``state``
        before every chunk: the states behind the chunks, and every turn's edits and state."""
        state, states = state.copy(), np.zeros(len(self.codes), np.int64)
        edits = np.full(len(self.codes), "", object)
        for step in range(self.size.max(initial=0)):
            some = self._running(step)
            at = self.first[some] + step
            ways = self.codes[at], state[some]
            total = _COST[ways] + after[at[:, None], _TO[ways]]
            best = *ways, total.argmin(axis=1)  # the first of equals
            edits[at] = _TEXT[best]
            states[at] = state[some] = _TO[best]
        return state, edits, states


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, 4)


def _run_chunks(rows: pa.RecordBatch) -> dict:
    """Costs before every chunk, less their least: only differences matter to what comes before."""
    before, _ = Chunks(rows.column("codes")).costs(_vectors(rows.column("behind")))
    before -= before.min(axis=1, keepdims=True)
    return {n: rows.column(n) for n in ("key", "chunk", "behind")} | {"before": before.tolist()}


def _guess_and_check(runs: pd.DataFrame) -> pd.DataFrame:
    """Go through one conversation's chunks from the last to the first with the runs made so far.
    Where a chunk has not run from the costs behind it, its first run stands in for now, and the
    run to make is reported (``open``)."""
    runs = runs.sort_values(["chunk", "made"], ascending=[False, True])
    behind, out = tuple(END.tolist()), []
    for chunk, made in runs.groupby("chunk", sort=False):
        known = {tuple(b): tuple(a) for b, a in zip(made["behind"], made["before"])}
        out.append((runs["key"].iloc[0], chunk, list(behind), behind not in known))
        behind = known.get(behind, tuple(made["before"].iloc[0]))
    return pd.DataFrame(out, columns=["key", "chunk", "behind", "open"])


def _enter(exits: pd.DataFrame) -> pd.DataFrame:
    """The state in which each of one conversation's chunks begins."""
    exits, state, out = exits.sort_values("chunk"), START, []
    for key, chunk, behind, after in exits[["key", "chunk", "behind", "exits"]].itertuples(index=False):
        out.append((key, chunk, list(behind), state, len(out) == len(exits) - 1))
        state = after[state]
    return pd.DataFrame(out, columns=["key", "chunk", "behind", "state", "last"])


def _exits(rows: pa.RecordBatch) -> dict:
    """The state behind every chunk for each state before it."""
    chunks = Chunks(rows.column("codes"))
    _, after = chunks.costs(_vectors(rows.column("behind")))
    ends = [chunks.trace(after, np.full(len(rows), s))[0] for s in range(4)]
    return {n: rows.column(n) for n in ("key", "chunk", "behind")} | {"exits": np.stack(ends, 1).tolist()}


def _borders(chunks: DataFrame) -> DataFrame:
    """Costs behind and state before each chunk of the conversations that have several."""
    spark = chunks.sparkSession
    folder = run_dir(spark, "turns")
    several = chunks.where("chunk > 0").select("key").distinct()
    chunks = chunks.join(several, "key", "left_semi")
    todo = chunks.withColumn("behind", F.array(*[F.lit(int(c)) for c in END]))
    made = 0
    while True:
        run = make_rows(todo, _run_chunks, "key string, chunk long, behind array<long>, before array<long>", "codes")
        run.withColumn("made", F.lit(made)).write.mode("append").parquet(folder)
        runs = spark.read.parquet(folder)
        found = runs.groupBy("key").applyInPandas(_guess_and_check, "key string, chunk long, behind array<long>, open boolean")
        found = found.checkpoint()
        made += 1
        todo = chunks.join(found.where("open").drop("open"), ["key", "chunk"])
        if found.where("open").isEmpty():
            break
    exits = make_rows(chunks.join(found.drop("open"), ["key", "chunk"]), _exits,
                      "key string, chunk long, behind array<long>, exits array<long>", "codes")
    return exits.groupBy("key").applyInPandas(_enter, "key string, chunk long, behind array<long>, state long, last boolean")


def _edit_turns(rows: pa.RecordBatch) -> dict:
    """Every turn's edits and the role behind them; the last chunk also gets what ends the conversation."""
    chunks = Chunks(rows.column("codes"))
    _, after = chunks.costs(_vectors(rows.column("behind")))
    end, edits, states = chunks.trace(after, rows.column("state").to_numpy())
    made = []
    for a, n, state, last in zip(chunks.first, chunks.size, end, rows.column("last").to_pylist()):
        made.append([{"edits": e, "state": s} for e, s in zip(edits[a:a + n], states[a:a + n].tolist())])
        if last and _TAIL[state]:
            made[-1].append({"edits": _TAIL[state], "state": ASSISTANT})
    return {"key": rows.column("key"), "chunk": rows.column("chunk"), "made": made}


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, turn, role, text``).

    One row per different turn and per place where a conversation needs more turns at its end:
    ``conv_id``, ``pos`` (from 1, by turn, NULL first, then by role and text), ``turn``, ``role`` and
    ``text`` as given (NULL for turns added at the end), ``copies`` (equal rows), ``fault`` (that of the
    first copy: ``blank``, ``duplicate``, ``truncated`` or NULL), ``edits`` and ``new_role``.  ``edits``
    are initials: turns inserted before this one (I), then Keep, Rerole, Delete or Insert for itself.
    ``new_role`` is its role afterwards, NULL if it goes.  ``illegal`` tells that it can't follow the turn
    before; ``new_turn`` that its turn number differs from that.

    Further copies of a turn go, at ``DELETE`` each.  A NULL text is blank, a NULL role is an empty one;
    a NULL ``conv_id`` is a conversation too.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    lines = (turns.select(key.alias("key"), "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
             .groupBy("key", "conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")))
    placed = positions_within(lines, ["key"], ["turn", "role", "text"], previous=["turn", "role"])

    words = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    small = placed.select("key", "pos", "role", F.sha2("text", 256).alias("digest"), (words == "").alias("blank"),
                          (~F.right(words, F.lit(1)).isin(*".!?")).alias("broken"))
    first = small.groupBy("key", "role", "digest").agg(F.min("pos").alias("pos")).select("key", "pos", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("broken"), "truncated"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*"sua"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    coded = small.join(first, ["key", "pos"], "left").withColumn("fault", fault).withColumn("code", code)
    coded = coded.select("key", "pos", "fault", "code").checkpoint()

    in_order = F.array_sort(F.collect_list(F.struct("pos", "code")))
    chunks = (coded.groupBy("key", F.expr(f"(pos - 1) div {CHUNK}").alias("chunk"))
              .agg(F.array_join(F.transform(in_order, lambda t: t["code"]), "").alias("codes")).checkpoint())
    alone = chunks.select("*", F.array(*[F.lit(int(c)) for c in END]).alias("behind"),
                          F.lit(START).cast("long").alias("state"), F.lit(True).alias("last"))
    if not chunks.where("chunk > 0").isEmpty():
        borders = _borders(chunks)
        several = borders.select("key").distinct()
        alone = alone.join(several, "key", "left_anti").unionByName(chunks.join(borders, ["key", "chunk"]))
    made = make_rows(alone, _edit_turns, "key string, chunk long, made array<struct<edits: string, state: long>>", "codes")
    made = made.select("key", "chunk", F.posexplode("made").alias("i", "made"))
    made = made.select("key", (F.col("chunk") * CHUNK + F.col("i") + 1).alias("pos"), "made.*")

    names = F.element_at(F.array(*map(F.lit, ["", "system", "user", "assistant"])), (F.col("state") + 1).cast("int"))
    op = F.right("edits", F.lit(1))
    pair = F.concat(F.substring("prev_role", 1, 1), initial)
    conv_id = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(turns.schema["conv_id"].dataType)
    return (made.join(coded.drop("code"), ["key", "pos"], "left")
            .join(placed.drop("conv_id"), ["key", "pos"], "left")
            .select(conv_id.alias("conv_id"), "pos", "turn", "role", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "fault", "edits",
                    F.when(op == "K", F.col("role")).when(op != "D", names).alias("new_role"),
                    ((F.col("pos") > 1) & F.col("role").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
                    (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("prev_turn"))).alias("new_turn")))


def _read_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Initials and digest of each conversation, whose rows follow each other in ``batches``."""
    now, edits, digest = None, [], None
    done = []
    for batch in batches:
        for key, initials, lines in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or key != now[0]:
                if now:
                    done.append((now[0], "".join(edits), digest.hexdigest()))
                now, edits, digest, between = (key,), [], hashlib.sha256(), b""
            edits.append(initials)
            if lines is not None:
                digest.update(between + lines.encode())
                between = b"\n"
        yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "audit", "repaired_sha256"), d)) for d in done], batch_schema(batch))
        done = []
    if now:
        yield pa.RecordBatch.from_pylist([{"conv_id": now[0], "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}],
                                         batch_schema(batch))


def batch_schema(batch: pa.RecordBatch) -> pa.Schema:
    return pa.schema([("conv_id", batch.schema.field("conv_id").type), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(edited: DataFrame) -> DataFrame:
    """What ``repair_turns`` found and did in each conversation that has turns.

    ``gaps`` (turn numbers missing between the least and the greatest), turns by first fault, ``illegal``
    successions, ``cost``, the initials of all edits (``audit``), and the SHA-256 of the repaired turns,
    written ``role:text`` on lines of their own.  As that digest depends on every byte before, one
    task reads a whole conversation for it, row by row.
    """
    op, extra = F.right("edits", F.lit(1)), F.col("copies") - 1
    inserted = F.length("edits") - 1
    cost = (INSERT * inserted + F.when(op == "D", DELETE).when(op == "R", RELABEL).when(op == "I", INSERT).otherwise(0)
            + F.when((F.col("fault") == "truncated") & (op != "D"), BROKEN).otherwise(0) + DELETE * extra)
    count = lambda fault: F.sum(F.when(F.col("fault") == fault, 1).otherwise(0))
    repeats = F.sum(F.when((F.col("fault") == "blank") | F.col("text").isNull(), 0).otherwise(extra))
    figures = edited.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.sum(F.col("new_turn").cast("long")), F.lit(0)).alias("gaps"),
        (count("blank") + F.sum(F.when(F.col("fault") == "blank", extra).otherwise(0))).alias("blank"),
        (count("duplicate") + repeats).alias("duplicate"), count("truncated").alias("truncated"),
        F.sum(F.col("illegal").cast("long") + extra).alias("illegal"), F.sum(cost).alias("cost"))

    before = F.when(inserted == 2, F.when(F.col("new_role") == "user", "user:\nassistant:\n").otherwise("assistant:\nuser:\n"))
    before = before.when(inserted == 1, F.when(F.col("new_role") == "user", "assistant:\n").otherwise("user:\n")).otherwise("")
    lines = F.concat(before, F.col("new_role"), F.lit(":"), F.coalesce("text", F.lit("")))
    rows = edited.select("conv_id", F.concat("edits", F.repeat(F.lit("D"), extra.cast("int"))).alias("edits"), lines.alias("lines"), "pos")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "pos").drop("pos")
    kind = edited.schema["conv_id"].dataType.simpleString()
    read = rows.mapInArrow(_read_in_order, f"conv_id {kind}, audit string, repaired_sha256 string")
    return with_matches(figures, read, "conv_id")
