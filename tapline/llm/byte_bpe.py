"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A rank file lists tokens in the order their merges were learned.  Merging a
text pair by pair needs the whole text; the transducer reads it byte by byte.
It rests on one property of such vocabularies: a sequence of tokens is the
encoding exactly if every two neighbours are the encoding of their own bytes.
So at each byte there is one right last token, and the only open question is
which of the tokens still being read will complete.  The states are the sets of
those open readings with the tokens each would be preceded by.  Short pieces of
text go through them side by side, in arrays.  For long ones the states are
built when first met, and tokens leave as soon as all readings agree on them,
which is after at most the length of the longest token.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

#: How the vocabularies' texts are cut into pieces; no token reaches over a cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: States and pieces that are remembered at a time, to be found anew after that: about 60 MB.
STATES, PIECES = 25_000, 150_000
#: Pairs of tokens are remembered in so many places, each until another pair needs its place: 8 MB.
PAIRS = 1 << 20
#: Stands for the token before the first; ids are smaller, and fit into 20 bits.
NOTHING = (1 << 20) - 1
#: Shorter pieces are read side by side, longer ones alone, in bytes.
LONG = 256
#: Follows a piece in place of a byte; no token goes on with it.
END = 256


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank on each line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Encodes byte strings by a rank table.

    A reading is a node of the token trie with the tokens before it, of which
    the first has already left.  A state is the set of readings open at a byte.
    Short pieces are read side by side, so that each step takes the next byte
    of all of them; their readings are rows of arrays, and no state is built.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._next: dict[int, int] = {}
        self._token = [NOTHING]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._next.setdefault(node << 9 | byte, len(self._token))
                if node == len(self._token):
                    self._token.append(NOTHING)
            self._token[node] = rank
        moves, nodes = (np.fromiter(side, dtype=np.int64, count=len(self._next)) for side in (self._next, self._next.values()))
        order = np.argsort(moves)
        self._from, self._to = moves[order], nodes[order]
        self._learn_merges()
        self._token = [rank if rank == NOTHING or self._made_of_bytes[rank] else NOTHING for rank in self._token]
        self._ends = np.array(self._token, dtype=np.int64)
        self._known = np.full(PAIRS, -1, dtype=np.int64)
        self._fit = lru_cache(maxsize=1 << 16)(lambda *pair: bool(self.fits(*np.array(pair).reshape(2, 1))[0]))
        self._restart()

    def _learn_merges(self) -> None:
        """Which two tokens make which third, and of which two each token was made; a byte is its own halves.

        A token that no merges lead to is only ever a whole piece.
        """
        ranks = self.ranks
        merges: list[int] = []
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                if (left := ranks.get(token[:at])) is not None and (right := ranks.get(token[at:])) is not None:
                    merges += (left << 20 | right, rank)
        pairs, made = np.array(merges, dtype=np.int64).reshape(-1, 2).T
        order = np.argsort(pairs)
        self._pairs, self._made = np.append(pairs[order], 1 << 62), np.append(made[order], 0)
        self._size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._size[list(ranks.values())] = [len(token) for token in ranks]
        self._made_of_bytes = self._size == 1
        sizes = self._size[made]
        self._halves = np.stack([np.arange(len(self._size))] * 2)
        for size in np.unique(sizes):  # longer tokens are made of shorter ones
            of_size = sizes == size
            left, right, token = pairs[of_size] >> 20, pairs[of_size] & NOTHING, made[of_size]
            earlier = (np.maximum(left, right) < token) & self._made_of_bytes[left] & self._made_of_bytes[right]
            left, right, token = left[earlier], right[earlier], token[earlier]
            apart = self._apart(left, right, token)
            self._halves[:, token[apart]] = left[apart], right[apart]
            self._made_of_bytes[token[apart]] = True

    def _apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether each two tokens stay apart when their bytes are merged together, by merges ``before`` a rank.

        Takes the tokens back to their halves at the border, the one made last
        first, and looks for a merge across the border that would have come
        while both stood there.
        """
        apart = np.ones(len(left), dtype=bool)
        open_ = np.arange(len(left))
        while len(open_):
            pair = left << 20 | right
            at = np.searchsorted(self._pairs, pair)
            across = (self._pairs[at] == pair) & (self._made[at] < before)
            apart[open_[across]] = False
            inner_left, inner_right = self._halves[1, left], self._halves[0, right]
            whole_left, whole_right = inner_left == left, inner_right == right
            undo_left = ~whole_left & (whole_right | (left > right))
            before = np.where(undo_left, left, right + 1)
            on = ~across & ~(whole_left & whole_right)
            left, right = np.where(undo_left, inner_left, left)[on], np.where(undo_left, right, inner_right)[on]
            before, open_ = before[on], open_[on]
        return apart

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two neighbours are the encoding of their own bytes; any token may come first."""
        pair = left << 20 | right
        place = (pair * 0x9E3779B97F4A7C1 >> 20) & (PAIRS - 1)
        known = self._known[place]
        fits = (known & 1).astype(bool)
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            fits[new] = left[new] == NOTHING
            inner = new[~fits[new]]
            fits[inner] = self._apart(left[inner], right[inner], np.full(len(inner), NOTHING))
            self._known[place[new]] = pair[new] << 1 | fits[new]
        return fits

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of many pieces as 32-bit integers, all read at once, byte by byte."""
        size = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        order = np.argsort(-size)
        size, longest_first = size[order], order.tolist()
        ends = np.cumsum(size + 1) - 1
        starts = ends - size
        text = np.frombuffer(b" ".join(map([*pieces, b""].__getitem__, [*longest_first, -1])), dtype=np.uint8).astype(np.int64)
        text[ends] = END
        last = np.full(len(text), NOTHING, dtype=np.int64)  # the right last token of the bytes up to each
        at = node = before = np.zeros(0, dtype=np.int64)
        for step in range(size[0] if len(size) else 0):
            begun = starts[: np.searchsorted(-size, -step)] + step
            at = np.concatenate([at + 1, begun])
            node = np.concatenate([node, np.zeros(len(begun), dtype=np.int64)])
            before = np.concatenate([before, last[begun - 1] if step else np.full(len(begun), NOTHING)])
            move = node << 9 | text[at]
            found = np.minimum(np.searchsorted(self._from, move), len(self._from) - 1)
            on = np.flatnonzero(self._from[found] == move)
            at, before, node = at[on], before[on], self._to[found[on]]
            token = self._ends[node]
            complete = np.flatnonzero(token != NOTHING)
            complete = complete[self.fits(before[complete], token[complete])]
            last[at[complete]] = token[complete]
        chosen = np.zeros(len(text), dtype=bool)
        at, first = ends - 1, starts
        while len(at):
            chosen[at] = True
            at = at - self._size[last[at]]
            at, first = at[(on := at >= first)], first[on]
        ids = last[chosen].astype("<i4").tobytes()
        bounds = (4 * np.cumsum(chosen)[ends]).tolist()
        encoded = [b""] * len(pieces)
        for i, begin, end in zip(longest_first, [0, *bounds], bounds):
            encoded[i] = ids[begin:end]
        return encoded

    def _restart(self) -> None:
        """Forget all states but the start: nothing read, nothing before it."""
        start = ((0, (NOTHING,)),)
        self._numbers = {start: 0}
        self._states = [start]
        self._moves: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _read(self, readings: Iterable[tuple], byte: int) -> list[tuple]:
        """The readings after one more byte; the last is the one with every byte in a token."""
        after = [(node, before) for old, before in readings if (node := self._next.get(old << 9 | byte)) is not None]
        complete = ((*before, token) for node, before in after if (token := self._token[node]) != NOTHING)
        return [*after, (0, next(tokens for tokens in complete if self._fit(*tokens[-2:])))]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build the state after one more byte, and the tokens that are certain by then."""
        readings = self._read(self._states[state], byte)
        certain = os.path.commonprefix([before for _, before in readings])
        following = tuple((node, before[len(certain) - 1 :]) for node, before in readings)
        number = self._numbers.setdefault(following, len(self._states))
        if number == len(self._states):
            self._states.append(following)
            self._moves.append({})
        self._moves[state][byte] = move = (number, tuple(certain[1:]))
        return move

    def encode_long(self, piece: bytes) -> bytes:
        """The token ids of one piece of any length as 32-bit integers; states are built when first met."""
        out: list[int] = []
        state = 0
        for byte in piece:
            state, certain = self._moves[state].get(byte) or self._move(state, byte)
            out += certain
        out += self._states[state][-1][1][1:]
        if len(self._states) > STATES:
            self._restart()
        return pack(f"<{len(out)}i", *out)


class Pieces:
    """Token ids by piece, encoded when first asked for.

    When full, the pieces met since the last time stay within reach, so the
    frequent ones are not encoded anew.
    """

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The token ids of texts that are cut into pieces."""
        if len(self.known) >= PIECES:
            self.known, self.older = {}, self.known
        missing = set().union(*texts).difference(self.known)
        self.known.update((piece, self.older[piece]) for piece in missing.intersection(self.older))
        new = {piece: piece.encode() for piece in missing.difference(self.known)}
        ranks = self.transducer.ranks
        whole = {piece: pack("<i", ranks[content]) for piece, content in new.items() if content in ranks}
        self.known.update(whole)
        short = [piece for piece, content in new.items() if len(content) < LONG and piece not in whole]
        self.known.update(zip(short, self.transducer.encode_short([new[piece] for piece in short])))
        long = new.keys() - whole.keys() - set(short)
        self.known.update((piece, self.transducer.encode_long(new[piece])) for piece in long)
        encoded = [b"".join(map(self.known.__getitem__, text)) for text in texts]
        for piece in long:
            del self.known[piece]
        return encoded


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Pieces:
    """One encoder for each rank file, kept until the task ends."""
    return Pieces(Transducer(parse_ranks(content)))


class Vocabulary:
    """The bytes of all tokens in one array, to gather those of many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.length = np.array([len(token) for token in tokens], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length

    def join(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.bytes[np.repeat(self.start[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(parse_ranks(content))


def decode_stream(ids: np.ndarray, tokens: Vocabulary, block: int = 1 << 16) -> Iterator[str]:
    """The text of a token stream, given out as its characters complete.

    A character may be spread over tokens: an incremental UTF-8 decoder holds
    back its first bytes until the rest arrives.  Bytes that are no UTF-8, which
    no encoded text has, become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for first in range(0, len(ids), block):
        yield decoder.decode(tokens.join(ids[first : first + block]))
    yield decoder.decode(b"", final=True)


def _mapped(df: DataFrame, column: str, result: str, kind: DataType, convert) -> DataFrame:
    """``df`` with ``result`` made from ``column``, about a megabyte of rows at a time."""
    others = [c for c in df.columns if c != result]
    schema = StructType([df.schema[c] for c in others]).add(result, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                step = max(1, batch.num_rows * (1 << 20) // max(batch.column(column).nbytes, 1))
                for first in range(0, batch.num_rows, step):
                    part = batch.slice(first, step)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), convert(part.column(column))], names=[*others, result])
        finally:  # Spark keeps the worker for other tasks, which would have less room
            _encoder.cache_clear()
            _vocabulary.cache_clear()

    return df.mapInArrow(run, schema)


def encode_texts(df: DataFrame, rank_file: str, text_column: str = "text", tokens_column: str = "tokens") -> DataFrame:
    """``df`` with each whole text's token ids in ``tokens_column``.

    ``rank_file`` is read on the driver and sent to the tasks (a vocabulary is
    about a megabyte).  Special tokens are ordinary text.  A null or empty text
    has no tokens.  A column that already has the name of the result is
    replaced; an empty table gives no rows.
    """
    with open(rank_file, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    split = regex.compile(SPLIT)

    def convert(texts: pa.Array) -> pa.Array:
        pieces = _encoder(content.value)
        encoded = pieces.encode([split.findall(text or "") for text in texts.to_pylist()])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), dtype="<i4"))

    return _mapped(df, text_column, tokens_column, ArrayType(IntegerType()), convert)


def decode_texts(df: DataFrame, rank_file: str, tokens_column: str = "tokens", text_column: str = "text") -> DataFrame:
    """``df`` with the text of each row's token ids in ``text_column``; null ids give an empty text."""
    with open(rank_file, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())

    def convert(rows: pa.Array) -> pa.Array:
        tokens = _vocabulary(content.value)
        ids = rows.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()).tolist()
        return pa.array(("".join(decode_stream(ids[first:last], tokens)) for first, last in zip([0, *ends], ends)), pa.string())

    return _mapped(df, tokens_column, text_column, StringType(), convert)
