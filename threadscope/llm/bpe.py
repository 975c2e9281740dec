"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

The merges of a vocabulary are compiled into a transducer that reads a word byte by byte. A state is
what the encoder still has to remember: the last token it emitted and the bytes whose tokens later
bytes could still change. States and transitions are made when a text first needs them, and words that
leave the same to remember share a state. A token is emitted as soon as all continuations agree on it,
which happens within a bounded number of bytes.

Two facts make this exact. The BPE encoding of a prefix ends in exactly one token, and a sequence of
tokens is the encoding of its bytes if and only if every two neighbours are the encoding of theirs.

Decoding joins the tokens' bytes and reads them with an incremental UTF-8 decoder, so a character may
be split over tokens or chunks. Null texts are empty and have no tokens. Computed columns take the
place of input columns of the same name.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import uuid
from bisect import insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.texts import free_others, keep_for, kept_columns, map_texts

# Splits a text into the pieces that are encoded separately.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Encoded pieces, and states and neighbour checks, that a worker remembers before it starts afresh. All together take
# about 250 MB; with 100,000 states it is half of that, and encoding takes up to twice as long.
MAX_PIECES = 200_000
MAX_REMEMBERED = 250_000
MET_PIECES = 1 << 22


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """What a read prefix leaves to remember; maps the next byte to the next state and the ids that are then certain.

    `before` is the last emitted token and `pending` the bytes read since. `last[i]` is the last token of the first
    i pending bytes, and `open` lists the places where a later token can still start.
    """

    __slots__ = ("transducer", "before", "pending", "last", "open", "rest")

    def __init__(self, transducer: Transducer, before: bytes, pending: bytes, last: tuple[bytes, ...], open_: tuple[int, ...]):
        self.transducer, self.before, self.pending, self.last, self.open = transducer, before, pending, last, open_
        self.rest = self.ids(len(pending))

    def ids(self, end: int) -> bytes:
        """The ids of the first `end` pending bytes."""
        ids = b""
        while end:
            token = self.last[end]
            ids = self.transducer.ids[token] + ids
            end -= len(token)
        return ids

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        found = self[byte] = self.transducer.step(self, bytes((byte,)))
        return found


class Transducer:
    """Encodes bytes by merge ranks; states and transitions are built on demand."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = MAX_REMEMBERED):
        self.ranks, self.remembered = ranks, remembered
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.prefixes = {t[:i] for t in ranks for i in range(1, len(t))}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.grown: dict[bytes, tuple | None] = {}
        self.states: dict[tuple[bytes, bytes], State] = {}
        self.start = State(self, b"", b"", (b"",), (0,))

    def edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """How a token's first and last part grow while it is merged, each with the highest rank merged until it is used up.

        None for a token that its own merges don't produce.
        """
        if token in self.grown:
            return self.grown[token]
        parts = [token[i: i + 1] for i in range(len(token))]
        none, rank = len(self.ranks) + 1, self.ranks.get
        firsts, lasts, first_high, last_high = [], [], -1, -1
        while len(parts) > 1:
            ranked = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == none:
                break
            i = ranked.index(best)
            first_high, last_high = max(first_high, best), max(last_high, best)
            if i == 0:
                firsts.append((parts[0], first_high))
                first_high = -1
            if i == len(parts) - 2:
                lasts.append((parts[-1], last_high))
                last_high = -1
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        found = self.grown[token] = ([*firsts, (token, none)], [*lasts, (token, none)]) if len(parts) == 1 else None
        return found

    def stand_together(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of the two tokens' bytes is these two tokens: no merge across their border comes first."""
        firsts = self.edges(right)
        if firsts is None or not left:
            return firsts is not None
        known = self.neighbours.get((left, right))
        if known is not None:
            return known
        if len(self.neighbours) > self.remembered:
            self.neighbours.clear()
        firsts, lasts, none = firsts[0], self.edges(left)[1], len(self.ranks) + 1
        i = j = 0
        while True:
            (last, last_until), (first, first_until) = lasts[i], firsts[j]
            across = self.ranks.get(last + first, none)
            if across < last_until and across <= first_until and across < none:
                known = False
                break
            if last_until == none and first_until == none:
                known = True
                break
            # The side whose merges come earlier grows; the left one does on equal ranks.
            if last_until <= first_until:
                i += 1
            else:
                j += 1
        self.neighbours[left, right] = known
        return known

    def step(self, state: State, byte: bytes) -> tuple[State, bytes]:
        """The next state and the ids that are now certain."""
        before, pending, last = state.before, state.pending + byte, state.last
        for at in state.open:
            token = pending[at:]
            if token in self.ranks and self.stand_together(last[at] or before, token):
                break
        last = (*last, token)
        still_open = [at for at in state.open if pending[at:] in self.prefixes]
        still_open.append(len(pending))
        # Walking back token by token from all open places leads to the last border that they share.
        border = 0
        if still_open[0]:
            borders = still_open.copy()
            while borders[0] != borders[-1]:
                latest = borders.pop()
                insort(borders, latest - len(last[latest]))
            border = borders[0]
            still_open = [at - border for at in still_open]
            # The token before the border matters only to one that starts there.
            before = b"" if still_open[0] else last[border]
        key = before, pending[border:]
        known = self.states.get(key)
        if known is None:
            known = self.states[key] = State(self, *key, (b"", *last[border + 1:]), tuple(still_open))
        certain = b""
        while border:
            certain = self.ids[last[border]] + certain
            border -= len(last[border])
        return known, certain

    def forget(self) -> None:
        """Drop all states; they refer to each other, so each is emptied."""
        for state in (self.start, *self.states.values()):
            state.clear()
        self.states.clear()

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece, as little-endian 32-bit integers."""
        if piece in self.ids:
            return self.ids[piece]
        if len(self.states) > self.remembered:
            self.forget()
        state, ids = self.start, b""
        for byte in piece:
            state, certain = state[byte]
            if certain:
                ids += certain
        return ids + state.rest


class _Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids; a missing one is encoded.

    Most pieces of a corpus occur once, so a piece is remembered when it comes a second time. `met` marks the hashes of
    pieces that have come before; a clash only remembers a piece early.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.met = bytearray(MET_PIECES)

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        at = hash(piece) % MET_PIECES
        if self.met[at]:
            if len(self) > MAX_PIECES:
                self.clear()
            self[piece] = ids
        self.met[at] = 1
        return ids


class Codec:
    """Encodes texts to ids and ids to text."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = MAX_REMEMBERED):
        self.pieces = _Pieces(Transducer(ranks, remembered))
        self.tokens = {i: t for t, i in ranks.items()}

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, PIECES.findall(text))), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of each chunk of ids; bytes of an unfinished character wait for the next chunk."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield decoder.decode(self.decode_bytes(ids))
        yield decoder.decode(b"", final=True)


def _codec(spark: SparkSession, ranks_path: str | None, remembered: int = MAX_REMEMBERED) -> tuple[str, Callable[[], Codec]]:
    """A run's name, and a function that gives the worker's codec; the rank file is read once, by the caller's process.

    A Python worker keeps its codec, with what it has already encoded, until it works for another run.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared, run = spark.sparkContext.broadcast(read_ranks(path)), uuid.uuid4().hex
    return run, lambda: keep_for(run, lambda: Codec(shared.value, remembered))


def encode_texts(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None,
                 keep: list[str] | None = None, remembered: int = MAX_REMEMBERED) -> DataFrame:
    """Append `token_ids`, the ids of each text; the rank file defaults to the one in TOKENIZER_DIR.

    `remembered` limits the states that each Python worker keeps in memory.
    """
    run, codec = _codec(docs.sparkSession, ranks_path, remembered)

    def encode(texts: pa.Array) -> list:
        ids = [codec().encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))]

    return map_texts(docs, text_col, "token_ids array<int>", encode, keep, run_name=run)


def decode_texts(tokens: DataFrame, ids_col: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """Append `decoded`, the UTF-8 bytes of each list of ids, and `decoded_text`, the same as text."""
    name, codec = _codec(tokens.sparkSession, ranks_path)
    carried = kept_columns(tokens, ["decoded", "decoded_text"])
    schema = tokens.select(*carried).withColumns({"decoded": F.lit(b""), "decoded_text": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_others(name)
        for batch in batches:
            ids = [np.array(x or [], "<u4") for x in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in carried], pa.array([codec().decode_bytes(x) for x in ids], pa.binary()),
                 pa.array(["".join(codec().decode_stream([x])) for x in ids], pa.string())],
                names=[*carried, "decoded", "decoded_text"])

    return tokens.mapInArrow(run, schema)


def check_round_trip(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Append digests of each text's ids and of the bytes they decode to, without storing the ids."""
    run, codec = _codec(docs.sparkSession, ranks_path)

    def digest(texts: pa.Array) -> list:
        counts, ids_sha, decoded_sha = [], [], []
        for text in texts.to_pylist():
            ids = codec().encode(text or "")
            counts.append(len(ids))
            ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
            decoded = hashlib.sha256()
            for piece in codec().decode_stream(ids[i: i + 4096] for i in range(0, len(ids), 4096)):
                decoded.update(piece.encode())
            decoded_sha.append(decoded.hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(decoded_sha)]

    return map_texts(docs, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest, keep,
                     run_name=run)


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return check_round_trip(spark.read.parquet(f"{base}/documents.parquet"), keep=["doc_id"])
