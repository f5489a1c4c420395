"""Packing tokenized examples into training sequences.

An example is an optional prompt, which bears no loss, and a text, which does.
A sequence has three limits at once: tokens, segments (pieces of examples, each
attended to on its own) and loss-bearing tokens.  Examples are placed by the
dot-product heuristic for vector bin packing: among the examples that still fit
the open sequence, the next is the one whose needs have the largest dot product
with what the sequence has left, both as shares of the limits.  What no whole
example fills, the beginning of one fills, and its rest waits for a later
sequence; so padding is left only where another limit is reached first.

Each task packs its own input partition from a small pool of waiting examples:
nothing is shuffled, memory does not grow with the input, and a lost task is
packed again the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablecheck.llm.tables import read
from tablecheck.llm.tokens import token_ids, vocabulary_path


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("limits must be positive")


@dataclass
class Example:
    """An example waiting to be placed, from ``start`` on."""

    key: object
    ids: np.ndarray
    prompt: int
    start: int = 0


@dataclass
class Piece:
    key: object
    start: int
    ids: np.ndarray
    no_loss: int
    total: int


@dataclass
class Pool:
    """Waiting examples and their remaining needs, kept as columns."""

    limits: Limits
    examples: list[Example] = field(default_factory=list)
    length: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    prompt: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, examples: list[Example]) -> None:
        self.examples += examples
        self.length = np.concatenate([self.length, np.array([len(e.ids) for e in examples], np.int64)])
        self.prompt = np.concatenate([self.prompt, np.array([e.prompt for e in examples], np.int64)])

    @property
    def tokens(self) -> int:
        return int(self.length.sum())

    def drop_placed(self) -> None:
        left = np.flatnonzero(self.length)
        self.examples = [self.examples[i] for i in left]
        self.length, self.prompt = self.length[left], self.prompt[left]

    def take(self, i: int, count: int) -> Piece:
        """The next ``count`` tokens of example ``i``."""
        e = self.examples[i]
        piece = Piece(e.key, e.start, e.ids[e.start : e.start + count], min(count, int(self.prompt[i])), len(e.ids))
        e.start += count
        self.length[i] -= count
        self.prompt[i] = max(0, self.prompt[i] - count)
        return piece

    def sequence(self, tokens: int) -> list[Piece]:
        """Fill one sequence of at most ``tokens`` tokens."""
        limits, pieces = self.limits, []
        room, loss_room = tokens, limits.loss_tokens
        while room and len(pieces) < limits.segments:
            loss = self.length - self.prompt
            whole = (self.length > 0) & (self.length <= room) & (loss <= loss_room)
            last = len(pieces) == limits.segments - 1
            too_long = not pieces and (self.length > tokens).any()
            if whole.any() and not last and not too_long:
                match = self.length * (room / limits.tokens**2) + loss * (loss_room / limits.loss_tokens**2)
                match += (limits.segments - len(pieces)) / limits.segments**2
                i = int(np.argmax(np.where(whole, match, -1.0)))
                count = int(self.length[i])
            else:  # the longest beginning that fits
                fits = np.minimum(np.minimum(self.length, room), self.prompt + loss_room)
                i = int(np.argmax(fits))
                count = int(fits[i])
                if not count:
                    break
            piece = self.take(i, count)
            pieces.append(piece)
            room -= count
            loss_room -= count - piece.no_loss
        return pieces


def pack_stream(batches: Iterator[list[Example]], limits: Limits, pool_sequences: int = 128) -> Iterator[list[list[Piece]]]:
    """Sequences of the examples in ``batches``, some at a time.

    Packing begins once ``pool_sequences`` sequences' worth of tokens wait and
    stops at half of that, so that there is always a choice of lengths.  The
    last tokens go to sequences whose lengths are powers of two, which trainers
    that batch by length take without padding.
    """
    pool = Pool(limits)
    high = pool_sequences * limits.tokens
    for batch in batches:
        pool.add(batch)
        made = []
        if pool.tokens > high or len(pool.examples) > 16 * pool_sequences:
            waiting = pool.tokens
            while waiting > high // 2:
                made.append(pool.sequence(limits.tokens))
                waiting -= sum(len(p.ids) for p in made[-1])
            pool.drop_placed()
        yield made
    waiting = pool.tokens
    while waiting:
        made = pool.sequence(min(limits.tokens, 1 << (waiting.bit_length() - 1)))
        waiting -= sum(len(p.ids) for p in made)
        yield [made]


def pack(
    docs: DataFrame,
    limits: Limits = Limits(),
    end_id: int = 1,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Training sequences of all rows of ``docs``, one row each.

    ``sequence_id``; ``ids``, the token ids as little-endian unsigned 32-bit
    integers; and ``pieces``, in order: the example's id, ``start`` and
    ``length`` of the piece in it, ``no_loss`` (leading tokens of the piece that
    bear no loss), ``example_tokens`` and ``offset`` in the sequence.

    Every example ends with ``end_id``, so null and empty texts have one token.
    Rows that repeat are packed as often as they occur; ids may be null.
    """
    path = vocabulary_path(vocabulary)
    id_type = docs.schema[id_col].dataType
    prompt = F.col(prompt_col).cast("string") if prompt_col else F.lit(None).cast("string")
    arrow_id = to_arrow_type(id_type)
    piece_type = pa.struct(
        [("id", arrow_id), *((n, pa.int64()) for n in ("start", "length", "no_loss", "example_tokens", "offset"))]
    )
    end = np.array([end_id], "<u4")

    def examples(batch: pa.RecordBatch) -> Iterator[list[Example]]:
        some, size = [], 0
        for key, before, text in zip(*(batch.column(i) for i in range(3))):
            head, body = token_ids(before.as_py(), path), token_ids(text.as_py(), path)
            some.append(Example(key.as_py(), np.concatenate([head, body, end]), len(head)))
            size += len(some[-1].ids)
            if size > 64 * limits.tokens or len(some) == 1024:
                yield some
                some, size = [], 0
        yield some

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for made in pack_stream((e for b in batches for e in examples(b)), limits):
            if not made:
                continue
            pieces = [p for s in made for p in s]
            ends = np.cumsum([len(s) for s in made])
            offsets = [o for s in made for o in np.cumsum([0, *(len(p.ids) for p in s[:-1])]).tolist()]
            columns = [
                pa.array([p.key for p in pieces], arrow_id),
                *(
                    pa.array(values, pa.int64())
                    for values in (
                        [p.start for p in pieces],
                        [len(p.ids) for p in pieces],
                        [p.no_loss for p in pieces],
                        [p.total for p in pieces],
                        offsets,
                    )
                ),
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(number, number + len(made)), pa.int64()),
                    pa.array([b"".join(p.ids.tobytes() for p in s) for s in made], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(piece_type))),
                ],
                names=["sequence_id", "ids", "pieces"],
            )
            number += len(made)

    fields = "start: bigint, length: bigint, no_loss: bigint, example_tokens: bigint, offset: bigint"
    schema = f"sequence_id bigint, ids binary, pieces array<struct<id: {id_type.simpleString()}, {fields}>>"
    return docs.select(F.col(id_col).alias("id"), prompt.alias("prompt"), F.col(text_col).cast("string").alias("text")).mapInArrow(sequences, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, one row per piece, with a checksum of its ids."""
    limits = Limits(segments=Limits.tokens)  # so that very short texts fill a sequence too
    packed = pack(read(spark, sf_dir, "documents"), limits).select("sequence_id", "ids", F.explode("pieces").alias("p"))
    own = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return packed.select(
        F.col("p.id").alias("doc_id"), "p.start", "p.length", F.crc32(own).alias("ids_crc32"),
        F.col("p.example_tokens").alias("doc_tokens"), "sequence_id", "p.offset",
    )
