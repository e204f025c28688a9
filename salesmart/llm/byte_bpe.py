"""Byte-level BPE encoding of texts and decoding of token ids, from a public rank file.

A text is split by the pattern that belongs to the rank file, and the bytes of each piece are joined pair by
pair, always the pair of the lowest rank first. That is done for the different words of a batch at once, and
workers remember the words they have met, so most words cost one lookup. Decoding joins the byte pieces of the ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, text_chunks

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# the split pattern published with the rank file; \s stands for Unicode's White_Space as in the file's own tokenizer
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
WORDS_KEPT = 150_000  # encoded words that a worker remembers; it starts anew beyond that
CHUNK = 1 << 20  # characters encoded at a time
ROWS_DECODED = 500  # rows decoded at a time
LONG = 200  # bytes; pieces beyond it are joined one by one, the others all together
SPACE_RUN = re.compile(r"\s\s")
NO_RANK = np.iinfo(np.int32).max


class BytePairs(dict):
    """A number for each word met so far (``str``: led by a space; ``bytes``: a piece as it is) and the ids of each number."""

    def __init__(self, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray] | None = None):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pair_keys, self.pair_ranks = pairs or self.joinable(ranks)
        self.forget()

    def __reduce__(self):
        return BytePairs, (self.ranks, (self.pair_keys, self.pair_ranks))

    @staticmethod
    def joinable(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of ranks whose bytes together have a rank, as sorted keys, and that rank."""
        pairs = {ranks[p[:i]] << 32 | ranks[p[i:]]: r for p, r in ranks.items() for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks}
        keys = np.array(sorted(pairs), np.int64)
        return keys, np.array([pairs[k] for k in keys.tolist()], np.int32)

    def forget(self) -> None:
        self.clear()
        self.new: list[str | bytes] = []
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str | bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has.

        Every round joins in each piece the pair of neighbours with the lowest rank, the leftmost among equals.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        of = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done = []
        pairs = np.full(len(ids), NO_RANK, np.int32)  # rank of each part with the next one
        inner = np.flatnonzero(of[1:] == of[:-1])
        pairs[inner] = self.rank_of(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            least = np.minimum.reduceat(pairs, starts)
            sizes = np.diff(starts, append=len(ids))
            open_ = np.repeat(least < NO_RANK, sizes)
            done.append((of[~open_], ids[~open_]))
            lowest = np.repeat(least, sizes)[open_]
            ids, of, pairs = ids[open_], of[open_], pairs[open_]
            at = np.flatnonzero(pairs == lowest)
            at = at[np.diff(of[at], prepend=-1) > 0]
            if not len(at):
                break
            ids[at] = pairs[at]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, of, pairs = ids[kept], of[kept], pairs[kept]
            at -= np.arange(len(at))  # one part fewer for each pair joined before
            pairs[at] = NO_RANK
            for left in (at[(at + 1 < len(ids)) & (of[np.minimum(at + 1, len(ids) - 1)] == of[at])], at[(at > 0) & (of[at - 1] == of[at])] - 1):
                pairs[left] = self.rank_of(ids[left], ids[left + 1])
        of, ids = (np.concatenate(x) for x in zip(*done, (of, ids)))
        return ids[np.argsort(of, kind="stable")].astype(np.int32), np.bincount(of, minlength=len(pieces))

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one long piece, in time near to proportional to its length."""
        ranks, n = self.ranks, len(piece)
        end = [*range(1, n + 1)]  # of the part that starts here
        before = [*range(-1, n - 1)]  # start of the part in front
        pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = end[start]
            if not 0 < middle < n or end[middle] != stop:
                continue  # one of the two parts has been joined to another since
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                if (rank := ranks.get(piece[start : end[stop]])) is not None:
                    heappush(pairs, (rank, start, end[stop]))
            if (left := before[start]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heappush(pairs, (rank, left, stop))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def learn(self) -> None:
        """Encode the words that were met since the last time."""
        words = [w for w in self.new if isinstance(w, str)]
        pieces = [p.encode() for p in self.split(" " + " ".join(words))] if words else []
        # a space opens the first piece of each word and none of the others
        opens = np.fromiter((p[:1] == b" " for p in pieces), bool, len(pieces))
        places = {True: iter(np.flatnonzero(np.array([isinstance(w, str) for w in self.new]))), False: iter([i for i, w in enumerate(self.new) if isinstance(w, bytes)])}
        owner = np.concatenate([np.array(list(places[True]), np.int64)[np.cumsum(opens) - 1] if pieces else np.empty(0, np.int64), np.array(list(places[False]), np.int64)])
        pieces += [w for w in self.new if isinstance(w, bytes)]
        order = np.argsort(owner, kind="stable")
        pieces, owner = [pieces[i] for i in order], owner[order]
        ids, sizes = self.merge([p if len(p) <= LONG else b"" for p in pieces])
        long = [i for i, p in enumerate(pieces) if len(p) > LONG]
        if long:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in long:
                parts[i] = np.array(self.merge_long(pieces[i]), np.int32)
                sizes[i] = len(parts[i])
            ids = np.concatenate(parts)
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(owner, sizes, len(self.new))).astype(np.int64)])
        self.new = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends."""
        if len(self) > WORDS_KEPT:
            self.forget()
        numbers, sizes = [], []
        for text in texts:
            text = text or ""
            if SPACE_RUN.search(text):  # a run of white space is split by what follows it
                first, words = text, []
            else:  # a single space always opens the piece that follows it, so words can be encoded one by one
                first, *words = text.split(" ")
            units = [*map(str.encode, self.split(first)), *words]
            numbers.append(np.fromiter(map(self.__getitem__, units), np.int64, len(units)))
            sizes.append(len(units))
        if self.new:
            self.learn()
        numbers = np.concatenate([*numbers, np.empty(0, np.int64)])
        starts, counts = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(starts - ends + counts, counts)]
        return ids, np.concatenate([[0], ends])[np.cumsum(sizes, dtype=np.int64)]

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Lists of ids, given out in pieces, so that a worker never holds those of a whole batch."""
        for texts in batches:
            for _, chunk in text_chunks((t.as_py() for t in texts), CHUNK):
                ids, ends = self.encode(chunk)
                yield pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids)


def decode_batches(pieces: list[bytes], batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The bytes of lists of ids, given out in pieces too."""
    for tokens in batches:
        for start in range(0, len(tokens), ROWS_DECODED):
            some = tokens.slice(start, ROWS_DECODED)
            yield pa.array([b"".join(map(pieces.__getitem__, t.values.to_numpy().tolist())) if t.is_valid else b"" for t in some], pa.binary())


def load_ranks(folder: str | None = None, file: str = RANK_FILE) -> dict[bytes, int]:
    """Rank of each byte piece; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of a text column (array of int); a null or empty text has none. An ``ids`` column there is replaced."""
    pairs = docs.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return pairs.value.encode_batches(batches)

    return docs.withColumn(ids, encode(F.col(text)))


def with_decoded(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for; null ids give no bytes. A ``to`` column there is replaced."""
    pieces = docs.sparkSession.sparkContext.broadcast([piece for piece, _ in sorted(ranks.items(), key=lambda r: r[1])])

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decode_batches(pieces.value, batches)

    return docs.withColumn(to, decode(F.col(ids)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = load_ranks()
    coded = with_decoded(with_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
