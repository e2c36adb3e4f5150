"""Pack tokenised documents into sequences by the sum-of-squares rule."""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlens.llm.shared import text_or_empty
from matchlens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 2
OPEN_SEQUENCES = 1024
CACHED_WORDS = 1_000_000
ID_BYTES = 4

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, found when first asked for.

    The tokenizer never joins characters across a blank, so the ids of a text are
    those of its words in a row. Words of plain Latin letters go to the
    vocabulary's merge model directly, everything else through the whole tokenizer.
    """

    plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if (parts := self.plain.fullmatch(word)) is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif parts[2] or not word.islower():
            self[word] = found = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
            return found
        else:
            [(spelled, _)] = [(word, None)] if word.isascii() else self.tokenizer.pre_tokenizer.pre_tokenize_str(word)
            ids = [t.id for t in self.merges.tokenize(spelled)]
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One table for each process, which later tasks go on using."""
    return WordIds(path)


@dataclass
class Piece:
    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at * ID_BYTES], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at * ID_BYTES:], self.doc_tokens))


@dataclass
class Packer:
    """Places pieces one by one; `closed` collects finished sequences, each a list of pieces.

    `levels[h]` counts the open sequences that hold h tokens. A piece goes where
    the sum of the squared counts grows least, which keeps levels varied, so that
    later pieces find a gap that they fill exactly.
    """

    size: int = SEQUENCE_TOKENS
    open_limit: int = OPEN_SEQUENCES
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))
    n_open: int = 0
    closed: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.size + 1, dtype=np.int64)

    def place(self, piece: Piece) -> None:
        """Add a piece of at most `size` tokens."""
        n = piece.length
        if n == self.size:
            self.closed.append([piece])
            return
        after = 2 * self.levels[n:] + 1
        after[-1] = 0  # a full sequence is closed and counts no more
        cost = after - 2 * self.levels[:self.size - n + 1] + 1
        cost[self.levels[:self.size - n + 1] == 0] = np.iinfo(np.int64).max
        cost[0] = after[0]  # a new sequence
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        self._keep([*pieces, piece], level + n)
        if self.n_open > self.open_limit:
            self.settle()

    def _keep(self, pieces: list[Piece], level: int) -> None:
        if level == self.size:
            self.closed.append(pieces)
        elif level:
            self.open[level].append(pieces)
            self.levels[level] += 1
            self.n_open += 1

    def settle(self, last: bool = False) -> None:
        """Fill the open sequences from one another, cutting a piece at each end.

        What remains is less than a sequence. It stays open, or at the `last` call
        is cut into sequences whose lengths are powers of two, which need no padding.
        """
        pieces = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held][::-1]
        self.open.clear()
        self.levels[:] = 0
        self.n_open = 0
        rest = sum(p.length for p in pieces)
        while rest:
            size = self.size if rest >= self.size else 1 << (rest.bit_length() - 1) if last else rest
            filled, room = [], size
            while room:
                piece = pieces.pop()
                if piece.length > room:
                    piece, left = piece.cut(room)
                    pieces.append(left)
                filled.append(piece)
                room -= piece.length
            rest -= size
            if size == self.size or last:
                self.closed.append(filled)
            else:
                self._keep(filled, size)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document's ids are those of its text and a separator; a null text counts as
    empty, so it is the separator alone. Documents longer than a sequence first
    fill whole ones. Each task packs the documents that it reads, in their order,
    and numbers its sequences itself: nothing is shuffled, and a task holds the ids
    of its open sequences only. All sequences are full but for up to
    log2(sequence_tokens) of each task, whose lengths are powers of two.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer_path)
        packer = Packer(sequence_tokens)
        number = TaskContext.get().partitionId() << 40
        separator = np.array([SEPARATOR_ID], "<u4").tobytes()

        def rows() -> pd.DataFrame:
            nonlocal number
            found = []
            for pieces in packer.closed:
                offset = 0
                for p in pieces:
                    found.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, number, offset))
                    offset += p.length
                number += 1
            packer.closed.clear()
            table = pd.DataFrame(found, columns=[c.split()[0] for c in PIECES.split(", ")])
            return table.astype({"doc_id": "Int64"})

        for batch in batches:
            for key, text in zip(batch["id"].astype("Int64"), batch["text"]):
                tokens = ids.of_text(text) + separator
                n_tokens = len(tokens) // ID_BYTES
                for at in range(0, n_tokens, sequence_tokens):
                    part = tokens[at * ID_BYTES:(at + sequence_tokens) * ID_BYTES]
                    packer.place(Piece(key, at, part, n_tokens))
            yield rows()
        packer.settle(last=True)
        yield rows()

    return docs.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text")).mapInPandas(
        pack, PIECES).withColumnRenamed("doc_id", id_column)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())


def pack_corpus(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return pack_documents(docs, default_tokenizer())
