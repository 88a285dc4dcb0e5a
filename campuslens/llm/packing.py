r"""Pack tokenized documents into training sequences of one length, by bounded-space online best fit.

A document is its token ids and an end id. Only documents longer than a sequence are cut: whole
sequences from the end, and what is left over stands first.

Each task packs the documents that it reads, in one pass. It holds a fixed number of open sequences,
known by their free space: bit ``f`` of one integer says that some open sequence has ``f`` ids free. The
lowest set bit from a piece's length up is the tightest fit, found without a search. A piece
that fits nowhere opens a sequence; if too many are open, the fullest closes first. Documents are
taken ``LOOKAHEAD`` at a time, long pieces before short ones, as the short ones fill the gaps.

A task that ends leaves some sequences half empty. These are packed again, as pieces of their own,
until few are left, so many small input files cost no more sequences than a large one.

Null and empty texts are one end id. Repeated rows are packed as rows of their own. A null id stays
null. An empty table gives an empty result. Input columns other than the id and the text are ignored.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value
from campuslens.llm.scratch import written

ship_by_value(__name__)

SEQUENCE = 2048
END_ID = 0
OPEN_SEQUENCES = 1024
LOOKAHEAD = 1000
# A sequence with at least this share of its places free is packed again when its task has ended.
LOOSE = 1 / 32
# Sequences that one task packs again.
LOOSE_PER_TASK = 200_000
# Longer texts go to the slower of two tokenizers, which has no limit on runs of white space.
FAST_TEXT = 200_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class OpenSequences:
    """Sequences that still take pieces, at most ``most`` of them, found by their free space."""

    def __init__(self, length: int, most: int) -> None:
        self._length, self._most = length, most
        self._free = 0
        self._by_free: dict[int, list[int]] = {}
        self._n_open = self._n_made = 0

    def _take(self, free: int) -> int:
        waiting = self._by_free[free]
        found = waiting.pop()
        if not waiting:
            self._free ^= 1 << free
        self._n_open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece of ``size`` ids, and the piece's place in it."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self._length, self._n_made
            self._n_made += 1
        left = free - size
        if left:
            if self._n_open == self._most:
                self._take((self._free & -self._free).bit_length() - 1)
            self._by_free.setdefault(left, []).append(found)
            self._free |= 1 << left
            self._n_open += 1
        return found, self._length - free

    def loose(self, least: int) -> list[tuple[int, int]]:
        """Number and used places of the open sequences with ``least`` places free or more."""
        return [(i, self._length - free) for free, ids in self._by_free.items() if free >= least for i in ids]


def _encoder(vocabulary: str):
    """text -> ids of the byte-level vocabulary in the JSON file ``vocabulary``; control strings are text."""
    import tiktoken
    from tokenizers import Tokenizer

    @functools.cache
    def whole() -> Tokenizer:
        found = Tokenizer.from_file(vocabulary)
        found.encode_special_tokens = True
        return found

    with open(vocabulary, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    # Such vocabularies write each byte as a printable character: itself, or the next free one from U+0100.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("fast", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        ids = fast.encode_ordinary(text) if len(text) <= FAST_TEXT else whole().encode(text, add_special_tokens=False).ids
        return np.array([*ids, END_ID], dtype="<u4")

    return encode


def _first_number() -> int:
    """Sequence numbers of a task start here, so that no two tasks share one."""
    return TaskContext.get().partitionId() << 32


def _first_pass(docs: DataFrame, vocabulary: str | None, length: int) -> DataFrame:
    """The pieces with their places, and a row without a piece for each loose sequence (its used places)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset", "used"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        sequences, first = OpenSequences(length, OPEN_SEQUENCES), _first_number()
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for low in range(0, batch.num_rows, LOOKAHEAD):
                rows = batch.slice(low, LOOKAHEAD)
                pieces = []
                for row, text in enumerate(rows.column(1)):
                    ids = encode(text.as_py() or "")
                    # The first piece is what whole sequences leave over.
                    edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                    pieces += [(row, k, a, ids[a:b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                pieces.sort(key=lambda p: -len(p[3]))
                sizes = [len(p[3]) for p in pieces]
                places = [sequences.place(n) for n in sizes]
                edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(edges, np.concatenate([p[3] for p in pieces]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array([p[0] for p in pieces])),
                        pa.array([p[1] for p in pieces], pa.int32()), pa.array([p[2] for p in pieces], pa.int64()),
                        pa.array(sizes, pa.int64()), ids, pa.array([zlib.crc32(p[3]) for p in pieces], pa.int64()),
                        pa.array([first + s for s, _ in places], pa.int64()), pa.array([at for _, at in places], pa.int64()),
                        pa.nulls(len(pieces), pa.int64()),
                    ],
                    names=names,
                )
        loose = sequences.loose(int(length * LOOSE))
        if loose:
            none = [pa.nulls(len(loose), t) for t in (id_type, pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64())]
            numbers, used = (pa.array(x, pa.int64()) for x in zip(*[(first + i, n) for i, n in loose]))
            yield pa.RecordBatch.from_arrays([*none, numbers, pa.nulls(len(loose), pa.int64()), used], names=names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pack,
        f"doc_id {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long, sequence_id long, offset long, used long",
    )


def _packed_again(loose: DataFrame, length: int) -> DataFrame:
    """sequence_id, joined and shift: each loose sequence goes into the sequence ``joined``, from ``shift`` on."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, hosts = OpenSequences(length, OPEN_SEQUENCES), {}
        for batch in batches:
            joined, shift = [], []
            for number, used in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at, place = sequences.place(used)
                # A sequence takes the number of the first one in it, which no other has.
                joined.append(hosts.setdefault(at, number))
                shift.append(place)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(joined, pa.int64()), pa.array(shift, pa.int64())], names=["sequence_id", "joined", "shift"]
            )

    tasks = loose.count() // LOOSE_PER_TASK + 1
    dealt = loose.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("used"), "sequence_id")
    return dealt.mapInArrow(pack, "sequence_id long, joined long, shift long")


def packed_pieces(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """doc_id, piece, start, length, ids, ids_crc32, sequence_id and offset per piece of every document.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file, readable on all executors; by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names there. ``ids`` of one sequence, put
    together by offset, are the row to train on.
    """
    made = written(_first_pass(docs, vocabulary, length), "packed-pieces")
    loose = made.where("used is not null").select("sequence_id", "used")
    moved = written(_packed_again(loose, length), "packed-again").where("joined <> sequence_id or shift <> 0")
    return (
        made.where("used is null")
        .join(moved, "sequence_id", "left")
        .select(
            "doc_id", "piece", "start", "length", "ids", "ids_crc32",
            F.coalesce("joined", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    )


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("ids")
