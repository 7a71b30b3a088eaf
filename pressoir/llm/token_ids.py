"""Token ids of whole texts, encoding each different word of a task once.

The tokenizer lowers the text, drops white space and never merges across it, so the ids of a text
are those of its words in turn.  Most texts repeat their words; a task therefore encodes a word
when it first meets it and gathers the ids of all texts from that table with numpy.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of these letters, with one closing mark at most: the letters are one unit for the
#: tokenizer, and so is the mark.  All other words go through the whole tokenizer.
_PLAIN = "^[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+[.,;:!?]?$"
_MARKS = ".,;:!?"


class WordEncoder:
    """Encodes texts word by word with the tokenizer definition ``spec`` (JSON)."""

    MOST_WORDS = 400_000  # the table starts anew beyond that, to bound its memory

    def __init__(self, spec: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers
        self._whole = Tokenizer.from_str(spec)
        self._whole.encode_special_tokens = True
        self._model = self._whole.model
        self._end_id = end_id
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self._clear()

    def _clear(self) -> None:
        self._known = {}
        self._ids, self._first, self._count = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        # Entries 0 to 7: the end of a text, nothing, and the closing marks.
        self._add([[self._end_id], [], *([t.id for t in self._model.tokenize(m)] for m in _MARKS)])

    def _add(self, ids: list[list[int]]) -> None:
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(count) - count])
        self._count = np.concatenate([self._count, count])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def _letters(self, word: str) -> list[int]:
        spelt = word if word.isascii() else word.translate(self._spelling)
        return [t.id for t in self._model.tokenize(spelt)]

    def _entries(self, words: pa.Array, encode) -> np.ndarray:
        """The table's entry of each of ``words``, encoding those that are new."""
        coded = words.dictionary_encode()
        different = coded.dictionary.to_pylist()
        known = self._known
        new = [w for w in different if w not in known]
        known.update(zip(new, range(len(self._count), len(self._count) + len(new))))
        self._add([encode(w) for w in new])
        return np.fromiter(map(known.__getitem__, different), np.int64, len(different))[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the n + 1 offsets between texts."""
        if len(self._known) > self.MOST_WORDS:
            self._clear()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten()
        lowered = pc.utf8_lower(words)
        stems = pc.ascii_rtrim(lowered, _MARKS)
        marks = pc.subtract(pc.binary_length(lowered), pc.binary_length(stems)).to_numpy()
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
        entry = np.ones((len(words), 2), np.int64)
        entry[plain, 0] = self._entries(stems.filter(pa.array(plain)), self._letters)
        last = pc.index_in(pc.binary_slice(lowered.cast(pa.binary()), -1), pa.array([m.encode() for m in _MARKS]))
        one = plain & (marks == 1)
        entry[one, 1] = last.to_numpy(zero_copy_only=False)[one] + 2
        # A blank before the word keeps it apart from the stems in the table; the tokenizer drops it.
        others = pc.binary_join_element_wise("", words.filter(pa.array(~plain)), " ")
        entry[~plain, 0] = self._entries(others, lambda w: self._whole.encode(w, add_special_tokens=False).ids)
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        entry = np.insert(entry.ravel(), 2 * ends, 0)
        count = self._count[entry]
        at = np.cumsum(count)
        ids = self._ids[np.repeat(self._first[entry] - (at - count), count) + np.arange(count.sum())]
        return ids, np.concatenate([[0], at[2 * ends + np.arange(len(ends))]])


@lru_cache(maxsize=1)
def word_encoder(spec: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, which keeps its table from task to task."""
    return WordEncoder(spec, end_id)


def read_spec(path: str) -> str:
    """The tokenizer definition at ``path`` (a few MB of JSON), on the driver, for all tasks."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file), ensure_ascii=False)
