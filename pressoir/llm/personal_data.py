"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed patterns find the regular forms.  A character model (``span_tagger``) learns from the spans
they mark in a sample of the texts, with what surrounds them, and from invented addresses with signs
spelt out, as in ``name [at] host (dot) org``.  It adds spans of a similar look.  Personal data of these
kinds holds a digit, an @ or a sign in brackets, so the model looks around those only.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import add_columns
from pressoir.llm.span_tagger import STEP, Tagger, classify, windows
from pressoir.llm.training import by_hash
from pressoir.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]

_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_NEXT_EMAIL = re.compile(_ADDRESS)
# From the start of a run of such characters only: a long run is then read once.
_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_ADDRESS}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELT_AT = r"[\[({<] ?(?:at|AT) ?[\])}>]"
_SIGN = re.compile(rf"[0-9@]|{_SPELT_AT}|[\[({{<] ?(?:dot|DOT) ?[\])}}>]")
_ALTERED = re.compile(rf"[\w.%+-]+ ?(?:@|{_SPELT_AT}) ?\w.*\w", re.S)
#: Ways to write the signs of an address in training; the first is the regular one.
_AT_FORMS = ["@", " [at] ", "[at]", " (at) ", "(at)", " {at} ", " <at> ", " [AT] "]
_DOT_FORMS = [".", ".", " [dot] ", "[dot]", " (dot) ", "(dot)"]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str):
    at = 0
    while match := (at and _NEXT_EMAIL.match(text, at)) or _EMAIL.search(text, at):
        yield match
        at = match.end()


def regular_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, by kind and start."""
    found = [(0, *m.span()) for m in _emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255
                                                                for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


def cells_to_read(text: str) -> np.ndarray:
    """Cells of the text with a digit, an @ or a sign in brackets, and those beside them."""
    at = {m.start() // STEP for m in _SIGN.finditer(text)}
    return np.array(sorted({c + d for c in at for d in (-1, 0, 1) if 0 <= (c + d) * STEP < len(text)}), np.int64)


def altered_addresses(texts: list[str], number: int) -> list[tuple[str, Span]]:
    """Pieces of the texts with an invented address, made of their own words, put between two words."""
    draw, out = random.Random(17), []
    spoken = [words for t in texts if len(words := re.findall(r"[^\W\d_]+", t[:10000])) > 3]
    for _ in range(number if spoken else 0):
        words = draw.choice(spoken)
        at = draw.randrange(len(words))
        name, host = draw.choice(words), draw.choice(words)
        if draw.random() < 0.4:
            name += draw.choice("._-") + draw.choice(words)
        ending = draw.choice(["com", "org", "net", "example", "fr", "de"])
        address = f"{name}{draw.choice(_AT_FORMS)}{host}{draw.choice(_DOT_FORMS)}{ending}"
        before = "".join(w + " " for w in words[max(at - 8, 0):at])
        after = draw.choice(["", ".", *(mark + " ".join(words[at:at + 8]) for mark in (" ", " ", ", ", ". ", "\n"))])
        out.append((before + address + after, (0, len(before), len(before) + len(address))))
    return out


def train_tagger(texts: list[str], plain: float = 1, altered: int = 600) -> Tagger:
    """A model of the regular spans in ``texts`` and of ``altered`` invented addresses.  For each window
    with a span it learns from ``plain`` windows without one, and from 100 at least, drawn from all texts."""
    tagger, x, y = Tagger(len(KINDS)), [], []
    labelled = [(text, regular_spans(text)) for text in texts]
    labelled += [(text, [span]) for text, span in altered_addresses(texts, altered)]
    for text, spans in labelled:
        tags = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            tags[start:end] = 2 * kind + 2
            tags[start] = 2 * kind + 1
        cells = cells_to_read(text)
        x.append(windows(classify(text), cells))
        y.append(windows(tags, cells))
    if x:
        x, y = np.concatenate(x), np.concatenate(y)
        y[:, 0] -= (y[:, 0] > 0) & (y[:, 0] % 2 == 0)  # a span cut by the window begins there
        marked = (y > 0).any(1)
        others = np.random.default_rng(13).permutation(np.flatnonzero(~marked))[:max(int(plain * marked.sum()), 100)]
        rows = np.concatenate([np.flatnonzero(marked), others])
        tagger.fit(x[rows], y[rows])
    return tagger


def _plausible(text: str, span: Span) -> bool:
    """Whether a span that only the model sees has the parts that its kind can't do without."""
    kind, start, end = span
    part = text[start:end]
    if kind == 0:
        return _ALTERED.fullmatch(part) is not None
    numbers = re.findall("[0-9]+", part)
    digits = "".join(numbers)
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame, most: int = 3000, plain: float = 1) -> DataFrame:
    """``docs`` with the number of regular spans of each kind (``n_email`` ...), ``base_spans`` and
    ``spans``: the regular ones, and these with the model's, as ``kind:start:end`` in code points.

    The model learns from about ``most`` of the texts that hold a digit, an @ or a sign in brackets: from all
    windows with a span, and ``plain`` times as many without one.  Its spans never overlap regular ones.
    NULL texts are empty; repeated rows get the same spans; texts of any length are read whole; an empty
    table gives no rows.  Columns with the names of results are replaced.
    """
    some = docs.select("doc_id", "text").where(F.col("text").rlike(_SIGN.pattern))
    sample = some.where(by_hash(F.lit(most / max(some.count(), 1)), "doc_id", "text")).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(train_tagger(sorted(sample["text"]), plain))  # some thousand weights

    def compute(rows: pa.RecordBatch) -> dict:
        texts = [t or "" for t in rows.column("text").to_pylist()]
        base = [regular_spans(t) if _SIGN.search(t) else [] for t in texts]
        spans = list(map(list, base))
        read = [i for i, t in enumerate(texts) if _SIGN.search(t)]
        if read:
            more = shared.value.spans([classify(texts[i]) for i in read], [cells_to_read(texts[i]) for i in read])
            for i, added in zip(read, more):
                taken = np.zeros(len(texts[i]) + 1, bool)
                for _, start, end in base[i]:
                    taken[start:end] = True
                spans[i] += [s for s in added if not taken[s[1]:s[2]].any() and _plausible(texts[i], s)]
        counts = {f"n_{kind}": [sum(s[0] == k for s in b) for b in base] for k, kind in enumerate(KINDS)}
        return counts | {"base_spans": list(map(spell, base)), "spans": list(map(spell, spans))}

    return add_columns(docs, compute, ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every stored document: counts, a digest of the regular spans, all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return find_personal_data(docs).select("doc_id", *[f"n_{k}" for k in KINDS],
                                           F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
