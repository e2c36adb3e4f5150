"""Byte-level BPE: encode by replaying merges over the corpus's words, and decode."""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.shared import text_or_empty
from matchlens.sources.tables import read_table

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How texts are split into words before merging.
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                 rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# No word reaches from one of these parts into the next.
PARTS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A blank inside a longer stretch of white space, before which a text can't be cut.
INNER_BLANK = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")
REMEMBERED_PARTS = 700_000
BLOCK_TEXTS = 1000
ID_BYTES = 4


class Joined(dict):
    """The token that two neighbours make, by left * size + right; `size` where they make none."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(self.tokens) + 1

    def __missing__(self, pair: int) -> int:
        left, right = map(self.tokens.get, divmod(pair, self.size + 1))
        self[pair] = made = self.size if left is None or right is None else self.ranks.get(left + right, self.size)
        return made


class Merges:
    """A vocabulary of byte strings by rank, and the merges that it stands for."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.joined = Joined(self.ranks)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word, as little-endian unsigned 32-bit numbers.

        All words stand in one row of tokens, at first one for each byte. An index
        from every pair that makes a token to its places is worked off in rank
        order, and each merge enters only the pairs with its two neighbours anew.
        """
        if not words:
            return []
        joined, none = self.joined, self.joined.size  # `none` also stands between words and for merged places
        span = none + 1
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        row = np.full(int(ends[-1]) + 1, none)
        is_byte = np.ones(len(row), bool)
        is_byte[ends] = False
        row[is_byte] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        token = row.tolist()
        before, after = list(range(-1, len(token) - 1)), list(range(1, len(token) + 1))
        places: dict[int, list[int]] = defaultdict(list)
        pairs, which = np.unique(row[:-1] * span + row[1:], return_inverse=True)
        made = np.array([joined[pair] for pair in pairs.tolist()])[which]
        first = np.flatnonzero(made != none)
        for at, rank in zip(first.tolist(), made[first].tolist()):
            places[rank].append(at)
        waiting = list(places)
        heapq.heapify(waiting)

        def enter(made: int, at: int) -> None:
            if made in places:
                places[made].append(at)
            else:
                heapq.heappush(waiting, made)
                places[made] = [at]

        while waiting:
            rank = heapq.heappop(waiting)
            from_left, held_up_to = rank * span, -1
            for at in sorted(places.pop(rank)):
                right = after[at]
                if joined[token[at] * span + token[right]] != rank:
                    continue  # an earlier merge took one of the two
                if at <= held_up_to:
                    enter(rank, at)
                    continue
                left, beyond = before[at], after[right]
                token[at], token[right] = rank, none
                after[at], before[beyond] = beyond, at
                if (made_left := joined[token[left] * span + rank]) != none:
                    enter(made_left, left)
                if (made_right := joined[from_left + token[beyond]]) != none:
                    enter(made_right, at)
                if made_left < rank or made_right < rank:  # this word has an earlier merge to do first
                    held_up_to = int(ends[np.searchsorted(ends, at)])
        row = np.array(token)
        stops = (np.cumsum(row != none)[ends] * ID_BYTES).tolist()
        ids = row[row != none].astype("<u4").tobytes()
        return [ids[start:stop] for start, stop in zip([0, *stops], stops)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for; an unknown id is an error."""
        return b"".join(map(self.joined.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Encoder:
    """Encodes blocks of texts, and remembers their parts for later blocks.

    A part is what stands between two blanks; as most do, it has its blank in
    front. Parts without one are kept as tuples.
    """

    def __init__(self, path: str):
        self.merges = Merges(path)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.number: dict[str | tuple[str], int] = defaultdict(lambda: len(self.number))
        self.ids: list[bytes] = []

    @staticmethod
    def parts(text: str) -> list[str | tuple[str]]:
        if INNER_BLANK.search(text):
            return [part[1:] if part[0] == " " else (part,) for part in PARTS.findall(text)]
        first, *others = text.split(" ")
        return [(first,), *others]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > REMEMBERED_PARTS:
            self.number.clear()
            self.ids.clear()
            self.merges.joined.clear()
        numbers = [np.fromiter(map(self.number.__getitem__, self.parts(text)), np.int32) for text in texts]
        self._learn([part[0] if isinstance(part, tuple) else " " + part
                     for part in islice(self.number, len(self.ids), None)])
        return [b"".join(map(self.ids.__getitem__, parts.tolist())) for parts in numbers]

    def _learn(self, parts: list[str]) -> None:
        """Find the ids of new parts. A word that is a token itself needs no merge."""
        split = [self.split(part) for part in parts]
        words = {word: word.encode() for word in chain.from_iterable(split)}
        known = {word: self.merges.ranks[raw].to_bytes(ID_BYTES, "little")
                 for word, raw in words.items() if raw in self.merges.ranks}
        others = [word for word in words if word not in known]
        known.update(zip(others, self.merges.replay([words[word] for word in others])))
        self.ids.extend(b"".join(map(known.__getitem__, found)) for found in split)


@functools.cache
def _encoder(path: str) -> Encoder:
    """One for each process, which later tasks go on using."""
    return Encoder(path)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, `ids` and `decoded`, the UTF-8 text that these ids give back.

    `ids` holds the text's token ids as little-endian unsigned 32-bit numbers.
    `ranks_path` names a file with a base64 token and its rank in every line; no
    special tokens are used. Each task merges the different words of a block of texts
    together and remembers them, so a word costs its merges once, however often it
    occurs.

    A null text counts as empty and has no ids. Rows are neither shuffled nor
    merged, so repeated rows and null ids come out as they went in.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_TEXTS):
                block = batch.slice(at, BLOCK_TEXTS)
                ids = encoder.encode(block["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array(ids, pa.binary()), pa.array(map(encoder.merges.decode, ids), pa.binary())],
                    [id_column, "ids", "decoded"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")).mapInArrow(
        encoded, f"`{id_column}` {id_type}, ids binary, decoded binary")


def default_ranks() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    return encode_documents(read_table(spark, base_dir, "documents"), default_ranks()).select(
        "doc_id", (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
