"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with an end id and cut into pieces only where they exceed the sequence
length. Pieces are dealt evenly to groups. Each group is packed by best fit, longest piece first, and then
improved by local search: the emptiest sequence moves its pieces into others, or exchanges one or two of them
for one piece of another sequence, so that others become as full as possible. Sequences that lose their last piece
disappear. The steps of one sequence are undone unless together they raise the sum of squared fills. Every sequence
with room left has its turn, again and again until a whole pass empties none.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchup_features.sources.workspace import scratch_folder, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_GROUP = 20_000
REMEMBERED_WORDS = 400_000


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the lower-casing word-end BPE vocabulary in `folder` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer(dict):
    """Token ids of a text, as little-endian 32-bit integers, for a tokenizer that drops white space.

    Such a tokenizer treats every stretch between spaces by itself, so ids are looked up per stretch and
    computed once. Stretches of plain Latin-1 characters skip the tokenizer's normalizer, which would only
    lower-case them, and go straight to its split pattern and merges.
    """

    _plain = regex.compile("[!-~¡-ÿ]+")

    def __init__(self, definition: str):
        super().__init__()
        self._whole = Tokenizer.from_str(definition)
        split, _ = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self._split = regex.compile(split["pattern"]["Regex"])
        # Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self._shown = {c: "".join(shown[b] for b in chr(c).encode()) for c in range(256)}

    def __missing__(self, stretch: str) -> bytes:
        if self._plain.fullmatch(stretch) and "<|" not in stretch:
            parts = self._split.findall(stretch.lower())
            ids = [t.id for p in parts for t in self._whole.model.tokenize(p.translate(self._shown))]
        else:
            ids = self._whole.encode(stretch, add_special_tokens=False).ids
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[stretch] = np.array(ids, dtype="<u4").tobytes()
        return found

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32. A NULL text is empty: its end id alone.

    With `keep_ids`, also `row`, a number for each input row, and `ids`, the piece's token ids.
    """
    with open(tokenizer or tokenizer_file(), encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = WordTokenizer(definition.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, pieces, parts = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = words.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        parts.append(part)
            columns = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
            found = {"doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "piece": pa.array(columns[0].astype(np.int32)),
                     **{name: pa.array(c) for name, c in zip(("start", "length", "ids_crc32"), columns[1:])}}
            if keep_ids:
                ends = np.r_[0, np.cumsum(columns[2])].astype(np.int32)
                found["row"] = pa.array(first + np.array(rows, np.int64))
                found["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), np.int32))
            first += batch.num_rows
            yield pa.RecordBatch.from_pydict(found)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
                                + ", row bigint, ids array<int>" * keep_ids)


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pieces per sequence: each piece, longest first, goes where it leaves the least room."""
    packed: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(packed)
            packed.append([])
        packed[at].append(i)
        by_room[room - size].append(at)
        rooms |= 1 << room - size
    return packed


class _Underfull:
    """Sequences with room left, indexed by room and by the piece sizes they hold."""

    def __init__(self, lengths: Sequence[int], packed: list[list[int]], capacity: int):
        self.lengths, self.packed, self.capacity = lengths, packed, capacity
        self.room: dict[int, int] = {}
        self.with_room: dict[int, set[int]] = defaultdict(set)
        self.holding: dict[tuple[int, int], set[int]] = defaultdict(set)
        self.before: dict[int, list[int]] = {}  # what sequences held before the steps being taken
        self.sizes: dict[int, int] = defaultdict(int)  # by room: bit s is set if a piece of size s is held
        for at in range(len(packed)):
            self.add(at)

    def add(self, at: int) -> None:
        room = self.capacity - sum(self.lengths[i] for i in self.packed[at])
        if room and self.packed[at]:
            self.room[at] = room
            self.with_room[room].add(at)
            for i in self.packed[at]:
                self.holding[room, self.lengths[i]].add(at)
                self.sizes[room] |= 1 << self.lengths[i]

    def take(self, at: int) -> None:
        room = self.room.pop(at)
        self.with_room[room].discard(at)
        if not self.with_room[room]:
            del self.with_room[room]
        for size in {self.lengths[i] for i in self.packed[at]}:
            self.holding[room, size].discard(at)
            if not self.holding[room, size]:
                self.sizes[room] ^= 1 << size

    def step(self, donor: list[int]) -> bool:
        """Take the step that leaves another sequence with the least room.

        Either a piece moves out of `donor`, or one or two of its pieces change places with one smaller piece.
        """
        best: tuple[int, list[int], int, int] | None = None
        for i in donor:
            size = self.lengths[i]
            room = min((r for r in self.with_room if r >= size), default=None)
            if room is not None and (best is None or room - size < best[0]):
                best = room - size, [i], room, 0
        for given in [[i] for i in donor] + [[i, j] for n, i in enumerate(donor) for j in donor[:n]]:
            if best is not None and not best[3]:
                break  # a piece that can move needs no exchange
            size = sum(self.lengths[i] for i in given)
            for room in self.with_room:
                least = max(1, size - room)
                if held := self.sizes[room] >> least & (1 << size - least) - 1:
                    back = least + (held & -held).bit_length() - 1
                    if best is None or room - size + back < best[0]:
                        best = room - size + back, given, room, back
        if best is None:
            return False
        _, given, room, wanted = best
        at = min(self.holding[room, wanted] if wanted else self.with_room[room])
        self.before.setdefault(at, list(self.packed[at]))
        self.take(at)
        for i in given:
            donor.remove(i)
        if wanted:
            back = next(i for i in self.packed[at] if self.lengths[i] == wanted)
            self.packed[at].remove(back)
            donor.append(back)
        self.packed[at].extend(given)
        self.add(at)
        return True

    def give_away(self, at: int) -> bool:
        """Take steps until sequence `at` is empty or none is left; undo them unless squared fill rose altogether."""
        self.before = {at: list(self.packed[at])}
        self.take(at)
        while self.packed[at] and self.step(self.packed[at]):
            pass
        squared = lambda pieces: sum(self.lengths[i] for i in pieces) ** 2
        if sum(squared(self.packed[i]) - squared(pieces) for i, pieces in self.before.items()) <= 0:
            for i, pieces in self.before.items():
                if i in self.room:
                    self.take(i)
                self.packed[i] = pieces
                if i != at:
                    self.add(i)
        self.add(at)  # what could not be given away leaves room for the next one's pieces
        return not self.packed[at]


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pieces per sequence after best fit and local search."""
    packed = best_fit(lengths, capacity)
    # No packing needs fewer: neither for the total nor for the pieces that cannot share a sequence.
    fewest = max(-(-sum(lengths) // capacity), sum(2 * size > capacity for size in lengths))
    count, before = len(packed), len(packed) + 1
    others = _Underfull(lengths, packed, capacity) if count > fewest else None
    while fewest < count < before:
        before = count
        for at in sorted(others.room, key=others.room.__getitem__, reverse=True):
            if count == fewest:
                break
            if at not in others.room:  # filled up by an earlier exchange
                continue
            count -= others.give_away(at)
    return [p for p in packed if p]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = SEQUENCE_TOKENS,
                   pieces_per_group: int = PIECES_PER_GROUP, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Rows of `docs` are packed one by one, also if ids repeat or are NULL. Every sequence holds at most
    `capacity` tokens without gaps. With `keep_ids`, `ids` holds the tokens, so that the pieces of a sequence in order
    of `offset` are its training text, and `row` tells repeated documents apart.
    """
    pieces = stored(token_pieces(docs, tokenizer, id_column, text_column, capacity, keep_ids),
                    scratch_folder(docs.sparkSession, "token-pieces"))
    groups = max(1, -(-pieces.count() // pieces_per_group))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        first = int(group["pack"].iloc[0]) << 32
        return group.drop(columns="pack").assign(sequence_id=first + sequence, offset=offset)

    sized = pieces.drop("ids")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sized.schema)
    placed = (sized.withColumn("pack", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))).groupBy("pack")
              .applyInPandas(place, f"{columns}, sequence_id bigint, offset bigint"))
    # Token ids join the places in the end, so that packing a group never holds its tokens.
    return placed.join(pieces.select("row", "piece", "ids"), ["row", "piece"]) if keep_ids else placed
