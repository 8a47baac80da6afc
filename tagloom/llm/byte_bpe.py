"""Byte-level BPE as a finite-state transducer.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbours are, so encoding is a walk over bytes: a state holds the readings
of the input that are still possible, each with the tokens it would emit.  As
soon as all readings agree on a token it is emitted.  Only readings that end
within one token of the current byte survive, so the lookahead is bounded by
the longest token.  States and arcs are built when first needed and shared by
all texts of a task.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import marshal
import os
import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.shared_objects import share, shared_value

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Ranks of byte strings, as in a ``.tiktoken`` file: the lowest merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        pairs = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, piece: bytes, stop_at: int = 1) -> list[bytes]:
        """Merge the best-ranked pair until none, or ``stop_at`` parts, are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > stop_at:
            ranked = [(self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == 1 << 62:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


class Transducer:
    """Encodes pieces of text; states and remembered pieces are bounded.

    Texts with many words of their own need hundreds of thousands of states, and
    every Python worker holds them, so they are kept as packed bytes and numbers.
    Pieces are remembered in two halves.  When the newer one is full the older
    one is forgotten, so pieces in steady use stay.
    """

    def __init__(self, vocabulary: Vocabulary, most_states: int = 300_000, most_pieces: int = 400_000):
        self.vocabulary = vocabulary
        self.most_states, self.most_pieces = most_states, most_pieces
        self.ranks = vocabulary.ranks
        self.starts = {token[:i] for token in self.ranks for i in range(1, len(token))}
        self.reachable: dict[bytes, bool] = {}
        self.halves: dict[bytes, list[bytes]] = {}
        self.neighbours: dict[int, bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.older_pieces: dict[str, tuple[int, ...]] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: dict[bytes, int] = {}
        self.readings: list[bytes] = []
        # By state and byte: the next state, and above it the place in ``emitted``.
        # By ``~state``: the place of what an input that ends there still emits.
        self.arcs: dict[int, int] = {}
        self.emissions: dict[tuple[int, ...], int] = {(): 0}
        self.emitted: list[tuple[int, ...]] = [()]
        self.begin = self._state((None, ((b"",),)))

    def _state(self, state) -> int:
        """The number of a state: the last emitted token, and per reading the
        tokens not yet emitted followed by the bytes of an unfinished one."""
        # Version 2 writes equal values as equal bytes.
        packed = marshal.dumps(state, 2)
        number = self.states.get(packed)
        if number is None:
            number = self.states[packed] = len(self.readings)
            self.readings.append(packed)
        return number

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that touch one end of a token while it is merged, from its
        outer byte to the token, each with the rank of the merge that ends it."""
        edge, ends = [], float("inf")
        while True:
            edge.append((token, ends))
            if len(token) == 1:
                return edge[::-1]
            ends = self.ranks[token]
            halves = self.halves.get(token)
            if halves is None:
                halves = self.halves[token] = self.vocabulary.merge(token, stop_at=2)
            token = halves[side]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Would merging leave both tokens whole when they stand side by side?

        Only a merge across their border could change them.  It happens when
        it ranks before the next merge of both parts at the border; equal
        ranks are merged from the left.
        """
        a_edge, b_edge = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = a_edge[i], b_edge[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _may_follow(self, left: bytes | None, right: bytes) -> bool:
        known = self.reachable.get(right)
        if known is None:
            known = self.reachable[right] = self.vocabulary.merge(right) == [right]
        if not known or left is None:
            return known
        pair = self.ranks[left] << 32 | self.ranks[right]
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) > 2 * self.most_states:
                self.neighbours.clear()
            known = self.neighbours[pair] = self._stay_apart(left, right)
        return known

    def _arc(self, state: int, byte: int) -> int:
        last, readings = marshal.loads(self.readings[state])
        found = []
        for reading in readings:
            grown = reading[-1] + bytes((byte,))
            if grown in self.starts:
                found.append((*reading[:-1], grown))
            if grown in self.ranks and self._may_follow(reading[-2] if len(reading) > 1 else last, grown):
                found.append((*reading[:-1], grown, b""))
        emitted = []
        while len(found[0]) > 1:
            token = found[0][0]
            if any(reading[0] != token or len(reading) == 1 for reading in found):
                last = None if all(len(reading) > 1 for reading in found) else last
                break
            last = token
            emitted.append(self.ranks[token])
            found = [reading[1:] for reading in found]
        arc = self.arcs[state << 8 | byte] = self._place(tuple(emitted)) << 32 | self._state((last, tuple(found)))
        return arc

    def _place(self, ranks: tuple[int, ...]) -> int:
        place = self.emissions.get(ranks)
        if place is None:
            place = self.emissions[ranks] = len(self.emitted)
            self.emitted.append(ranks)
        return place

    def _ending(self, state: int) -> tuple[int, ...]:
        place = self.arcs.get(~state)
        if place is None:
            whole = next(reading for reading in marshal.loads(self.readings[state])[1] if reading[-1] == b"")
            place = self.arcs[~state] = self._place(tuple(self.ranks[token] for token in whole[:-1]))
        return self.emitted[place]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        rank = self.ranks.get(piece)
        if rank is not None:
            return (rank,)
        if len(self.readings) > self.most_states:
            self._reset()
        out: list[int] = []
        state, known_arc, emitted = self.begin, self.arcs.get, self.emitted
        for byte in piece:
            arc = known_arc(state << 8 | byte)
            if arc is None:
                arc = self._arc(state, byte)
            state = arc & 0xFFFFFFFF
            if arc != state:
                out.extend(emitted[arc >> 32])
        out.extend(self._ending(state))
        return tuple(out)

    def encode(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        known, extend = self.pieces, out.extend
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = self.older_pieces.get(piece)
                if ids is None:
                    ids = self.encode_piece(piece.encode("utf-8"))
                if len(piece) <= 64:
                    if 2 * len(known) >= self.most_pieces:
                        self.older_pieces, self.pieces = known, {}
                        known = self.pieces
                    known[piece] = ids
            extend(ids)
        return out


class StreamDecoder:
    """Turns ids back into text as they arrive.

    A UTF-8 state machine keeps the bytes of a character that is not complete
    yet, so text never breaks inside a character.  Bytes that cannot form one
    become U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        return self.machine.decode(b"".join([self.tokens[i] for i in ids]), last)


def vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    documents: DataFrame, vocabulary_file: str, pattern: str = SPLIT_PATTERN, with_ids: bool = True,
    decode_step: int = 65_536,
) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded
    UTF-8) and, unless switched off, ``ids``.  A null text is encoded as an
    empty one: no tokens.  Repeated rows each get a row; other columns are
    ignored.  The vocabulary is read once on the driver and broadcast: its size
    is that of one rank file.  States built for one task serve the later ones.
    """
    with open(vocabulary_file, "rb") as file:
        transducer = Transducer(Vocabulary.parse(file.read()))
    shared = share(documents.sparkSession, transducer)

    def rows(batches):
        import regex

        transducer, split = shared_value(shared), regex.compile(pattern).findall
        vocabulary = transducer.vocabulary
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts, digests, decoded, all_ids = [], [], [], []
                for value in part.column("text"):
                    ids = transducer.encode(split(value.as_py() or ""))
                    counts.append(len(ids))
                    packed = struct.pack(f"<{len(ids)}I", *ids)
                    digests.append(hashlib.sha256(packed).hexdigest())
                    decoder, text = StreamDecoder(vocabulary), hashlib.sha256()
                    for at in range(0, len(ids) + 1, decode_step):
                        text.update(decoder.feed(ids[at:at + decode_step], at + decode_step > len(ids)).encode("utf-8"))
                    decoded.append(text.hexdigest())
                    if with_ids:
                        all_ids.append(ids)
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                           pa.array(decoded, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        rows, schema + ", ids ARRAY<INT>" * with_ids
    )
