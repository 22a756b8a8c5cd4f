"""Token counts by a linear longest-match automaton.

A text is cut greedily into the longest vocabulary entries, from left to right.  The
vocabulary's trie gets failure links: where no child goes on, the link says which entries
are complete by then and which state holds the rest, so every byte is read once and no
piece is built.  Only the number of completed entries is kept.

Long texts are read in parallel from places that no entry can span.

A byte-pair tokenizer joins pairs by rank and not by length, so for its vocabulary the count
is an estimate: close in total, some percent off for single texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.llm.automata import COUNT_BITS, COUNT_MASK, walk
from farebox.llm.texts import Texts, map_texts
from farebox.sources.tables import table_path

LANE_BYTES = 512
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


@dataclass
class Automaton:
    """`rest`: entries that a text ending in a state still completes; `joined`: byte pairs inside entries."""

    table: np.ndarray
    rest: np.ndarray
    joined: np.ndarray

    @staticmethod
    def of(entries: Iterable[bytes]) -> Automaton:
        """A byte that no entry begins with counts as an entry of its own.  Entries have at most 255 bytes."""
        whole = set(entries) - {b""}
        if max(map(len, whole), default=0) > COUNT_MASK:
            raise ValueError(f"a vocabulary entry has more than {COUNT_MASK} bytes")
        joined = np.zeros((256, 256), bool)
        levels: dict[int, set[bytes]] = {}
        for entry in whole:
            for k in range(len(entry)):
                levels.setdefault(k + 1, set()).add(entry[: k + 1])
            joined[list(entry[:-1]), list(entry[1:])] = True
        # State 0 is the empty text.  An entry that nothing extends ends at once and needs no state.
        extended = {p[:-1] for level in levels.values() for p in level} | {b""}
        state = {p: i for i, p in enumerate(sorted(extended, key=lambda p: (len(p), p)))}
        link, done, rest = np.zeros((3, len(state)), np.int64)
        table = np.ones((len(state), 256), np.int64)
        for _, level in sorted(levels.items()):
            # Where the way ends after p: the entries complete by then, and the state of what is left.
            for p in level:
                before, own = state[p[:-1]], state.get(p)
                if own is None:
                    table[before, p[-1]] = 1
                    continue
                if p in whole or not before:
                    done[own], link[own] = 1, 0
                else:
                    read = int(table[link[before], p[-1]])
                    done[own], link[own] = done[before] + (read & COUNT_MASK), (read >> COUNT_BITS) // 256
            for p in level & extended:
                own = state[p]
                table[state[p[:-1]], p[-1]] = own * 256 << COUNT_BITS
            for p in level & extended:
                own = state[p]
                table[own] = table[link[own]] + done[own]
                rest[own] = done[own] + rest[link[own]]
        return Automaton(table.ravel().astype(np.uint32 if table.max() < 1 << 32 else np.int64), rest, joined)

    def counts(self, texts: Texts) -> np.ndarray:
        """The number of entries that each whole text is cut into."""
        size = len(texts.data)
        cut = np.ones(size + 1, bool)
        cut[1:-1] = ~self.joined[texts.data[:-1], texts.data[1:]]
        cut[texts.offsets] = True
        places = np.flatnonzero(cut)
        start = np.union1d(places[np.searchsorted(places, np.arange(0, size, LANE_BYTES))], texts.offsets)
        start, end = start[:-1], start[1:]
        counts, states = walk(self.table, texts.data, start, end)
        text = np.searchsorted(texts.offsets, start, side="right") - 1
        return np.bincount(text, counts + self.rest[states // 256], len(texts)).astype(np.int64)


def read_vocabulary(path: str) -> list[bytes]:
    """Entries of a rank file: one base64 entry and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, entries: Iterable[bytes], keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Returns `document` (a struct of the columns `keep`) and `n_tokens` of its whole text.

    Null and empty texts have 0.  The vocabulary is sent to every task as a table of 1 KB
    for each entry that another one extends.
    """
    made = Automaton.of(entries)
    sent = docs.sparkSession.sparkContext.broadcast((made.table, made.rest, made.joined))
    return map_texts(docs, text, keep, T.StructType([T.StructField("n_tokens", T.LongType())]), lambda texts: [Automaton(*sent.value).counts(texts)])


def run_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document; the vocabulary defaults to a file in the folder TOKENIZER_DIR."""
    entries = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), entries).select("document.doc_id", "n_tokens")
