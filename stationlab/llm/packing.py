"""Pack tokenized documents into fixed training windows with minimum bin slack.

Every task packs the documents of its own input partition, so token ids are
never shuffled and memory is bounded by a pool of pieces. Documents longer
than a window give full windows; what is left of each document waits in the
pool. For each window the longest waiting piece is placed first, then a
subset-sum dynamic programme over the multiset of waiting lengths finds the
pieces that come closest to the capacity (one bit per reachable length, the
counts recovered by walking the steps backwards). Only a gap that no subset
fills makes the packer cut one more piece. The last window of a task is cut at
powers of two, which are valid window sizes themselves, so nothing is padded.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

WINDOW = 1024
POOL_PIECES = 2048
MEMO_WORDS = 500_000
LONG_WORD = 1000

PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# The vocabulary's added token, whose id follows those of the merged bytes. It is
# one token wherever it stands in a text.
END_OF_TEXT = "<|endoftext|>"

# A word with the white space before it. Tokens never reach from a word into
# the white space after it, so words can be encoded one by one. The four
# separators are white space to Python but not to the tokenizer.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f")
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` vocabulary: each line a token in Base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, computed when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: max(ranks.values()) + 1})

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONG_WORD:
            return self.long_word(word)
        if len(self) > MEMO_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encoding.encode(word, allowed_special="all"), "<u4").tobytes()
        return ids

    def long_word(self, word: str) -> bytes:
        """Ids of a word after much white space, which the pattern's look-ahead could not pass over.

        White space is one piece, but for its last character before a word.
        """
        start = len(word) - len(word.lstrip(WHITE_SPACE))
        if start < len(word) and not word.startswith(END_OF_TEXT, start):
            start -= start > 0
        ids = self.encoding._encode_single_piece(word[:start]) if start else []
        return np.array(ids + self.encoding.encode(word[start:], allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORDS.findall(text)))


def closest_fill(counts: list[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity``.

    ``counts[n]`` is the number of pieces of length ``n``. Bit ``s`` of
    ``reached`` says that some subset sums to ``s``.
    """
    mask = (1 << (capacity + 1)) - 1
    reached, steps = 1, []
    for length in range(min(capacity, len(counts) - 1), 0, -1):
        left, share = min(counts[length], capacity // length), 1
        while left:
            share = min(share, left)
            wider = reached | (reached << (share * length)) & mask
            if wider != reached:
                steps.append((length, share, reached))
                reached = wider
            left -= share
            share *= 2
        if reached >> capacity:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += share
            total -= length * share
    return taken


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows, holding a bounded pool."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.counts, self.size = [0] * (window + 1), 0

    def _put(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.waiting[length].append(piece)
        self.counts[length] += 1
        self.size += 1

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.size -= 1
        return self.waiting[length].pop()

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, ids, doc_tokens, self.sequence, offset
            offset += length
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        step, tokens = 4 * self.window, len(ids) // 4
        full = len(ids) // step
        for i in range(full):
            yield from self._close([(doc_id, i * self.window, ids[i * step:(i + 1) * step], tokens)])
        if len(ids) > full * step:
            self._put((doc_id, full * self.window, ids[full * step:], tokens))

    def _cut(self, piece: tuple, length: int) -> tuple:
        """Split off the first ``length`` tokens; the rest waits again."""
        doc_id, start, ids, doc_tokens = piece
        self._put((doc_id, start + length, ids[4 * length:], doc_tokens))
        return doc_id, start, ids[:4 * length], doc_tokens

    def drain(self, keep: int) -> Iterator[tuple]:
        """Close windows until at most ``keep`` pieces wait."""
        longest = self.window
        while self.size > keep:
            while not self.counts[longest]:
                longest -= 1
            pieces, room = [self._take(longest)], self.window - longest
            for length, n in closest_fill(self.counts, room).items():
                pieces += [self._take(length) for _ in range(n)]
                room -= length * n
            if room and self.size:
                # every piece that still waits is longer than the gap
                shortest = next(n for n in range(1, self.window + 1) if self.counts[n])
                pieces.append(self._cut(self._take(shortest), room))
                longest, room = self.window, 0
            if room:
                yield from self._powers_of_two(pieces)
            else:
                yield from self._close(pieces)

    def _powers_of_two(self, pieces: list[tuple]) -> Iterator[tuple]:
        total = sum(len(p[2]) // 4 for p in pieces)
        pieces = pieces[::-1]
        for bit in reversed(range(total.bit_length())):
            room, part = (1 << bit) * (total >> bit & 1), []
            while room:
                doc_id, start, ids, doc_tokens = pieces.pop()
                length = min(room, len(ids) // 4)
                part.append((doc_id, start, ids[:4 * length], doc_tokens))
                if 4 * length < len(ids):
                    pieces.append((doc_id, start + length, ids[4 * length:], doc_tokens))
                room -= length
            if part:
                yield from self._close(part)


def pack_documents(docs: DataFrame, ranks_file: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into windows of ``window`` tokens.

    One row per piece of a document: ``start`` and ``length`` within the
    document's ids, the ids themselves as little-endian unsigned 32-bit
    integers, the document's token count, the window (``sequence_id``) and the
    place in it. A document's ids end with ``end_id``. Windows are full, except
    that each input partition's last one may be cut into windows whose sizes are
    powers of two.

    A null or empty text is just ``end_id``. Repeated rows are packed each. An
    empty table gives no rows. Other columns are ignored.
    """
    # Read once here and sent to the executors, which need not have the file.
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([(name, {"ids": pa.binary()}.get(name, pa.int64()))
                        for name in re.findall(r"(\w+) \w+", PIECES_SCHEMA)])

    def pack(batches):
        words = WordIds(ranks.value)
        packer = Packer(window, TaskContext.get().partitionId() << 40)

        def table(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                rows.extend(packer.add(doc_id.as_py(), words.encode(text.as_py() or "") + end))
                if packer.size > POOL_PIECES:
                    rows.extend(packer.drain(POOL_PIECES // 2))
                if len(rows) > 4096:
                    yield table(rows)
                    rows = []
        rows.extend(packer.drain(0))
        if rows:
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_SCHEMA)


def default_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return pack_documents(docs, default_ranks()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
