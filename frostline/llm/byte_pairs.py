"""Byte-pair encoding and decoding of documents.

The merge table is turned into a finite-state transducer that reads a piece of
text byte by byte. An encoding is right exactly when every two neighbouring
tokens would also come out if their bytes were encoded alone. So each state
holds the ways in which the last bytes may still be part of a longer token,
each with the token before it. With every byte the transducer puts out the last
token of the encoding so far. Read from the end of the piece, these give all its
tokens: each ends where the next one starts. States and transitions are made
when text first needs them and then looked up. They are plain numbers, so that
a task can remember very many.

Decoding joins the tokens' bytes in blocks and passes them through an
incremental UTF-8 decoder, which keeps an unfinished character until its other
bytes arrive.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from frostline.llm.batches import map_texts
from frostline.llm.token_counts import PIECES

#: States that a task remembers before it starts afresh.
MOST_STATES = 400_000
#: Encoded pieces that a task remembers; those not seen lately go first.
MOST_PIECES = 300_000
#: Tokens decoded at a time within one document.
BLOCK = 100_000

_machines: dict[int, MergeTransducer] = {}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token ids by token bytes, from a rank file (base64 bytes and a number on each line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class PackedPieces(dict):
    """Token ids of pieces of text, as bytes of 32-bit integers; makes those that are missing."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES // 2:
            self.older = self.copy()
            self.clear()
        packed = self.older.get(piece) or array("i", self.encode(piece.encode("utf-8", "replace"))).tobytes()
        self[piece] = packed
        return packed


class MergeTransducer:
    """Encodes pieces of text with lazily made states; see the module's text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}  # (node, byte) -> node of the tree of tokens
        self.token_at: list[int] = [-1]
        self.inner: list[bool] = [False]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                key = node << 8 | byte
                if key not in self.children:
                    self.children[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.inner.append(False)
                node = self.children[key]
            self.token_at[node] = rank
        self.edges: dict[int, tuple[list[bytes], list[bytes]] | None] = {}
        self.joinable: dict[int, bool] = {}
        self.packed = PackedPieces(self.encode)
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first."""
        start = (0, -1)
        self.state_ids = {start: 0}
        self.states = [start]  # node and token before it of each way, in a row; the last way's token is put out
        self.steps: dict[int, int] = {}  # (state, byte) -> next state

    def merged(self, token: bytes) -> tuple[list[bytes], list[bytes]] | None:
        """The parts at a token's left and right edge while its bytes merge; None if they never become the token."""
        parts = [token[k : k + 1] for k in range(len(token))]
        left, right = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append(parts[0])
            if at == len(parts) - 1:
                right.append(parts[-1])
        return left, right

    def edges_of(self, token: int) -> tuple[list[bytes], list[bytes]] | None:
        if token not in self.edges:
            self.edges[token] = self.merged(self.bytes_of[token])
        return self.edges[token]

    def may_follow(self, before: int, after: int) -> bool:
        """Whether two tokens stay apart when their joined bytes are merged.

        Follows the parts on both sides of the seam in the order in which they
        grow. They stay apart if no merge across the seam is ever due before the
        next merge on either side; of equal ranks, the one further left is due.
        """
        key = before << 32 | after
        known = self.joinable.get(key)
        if known is not None:
            return known
        a, b = self.edges_of(before), self.edges_of(after)
        apart = a is not None and b is not None
        if apart:
            lefts, rights, i, j = a[1], b[0], 0, 0
            never, ranks = 1 << 40, self.ranks
            while True:
                across = ranks.get(lefts[i] + rights[j], never)
                grow_left = ranks[lefts[i + 1]] if i + 1 < len(lefts) else never
                grow_right = ranks[rights[j + 1]] if j + 1 < len(rights) else never
                if across < grow_left and across <= grow_right and across < never:
                    apart = False
                    break
                if grow_left == grow_right == never:
                    break
                if grow_left <= grow_right:
                    i += 1
                else:
                    j += 1
        if len(self.joinable) > 2 * MOST_STATES:
            self.joinable.clear()
        self.joinable[key] = apart
        return apart

    def step(self, state: int, byte: int) -> int:
        """Next state; makes it if it is new."""
        ways, whole, joinable, known = [], -1, self.joinable, self.states[state]
        for node, last in zip(known[::2], known[1::2]):
            node = self.children.get(node << 8 | byte, 0)
            if not node:
                continue
            token = self.token_at[node]
            if (
                whole < 0
                and token >= 0
                and (self.edges_of(token) if last < 0 else joinable.get(last << 32 | token) or self.may_follow(last, token))
            ):
                whole = token
            if self.inner[node]:
                ways += node, last
        if whole < 0:
            raise ValueError("the vocabulary lacks single bytes or its ranks are not merge ranks")
        made = (*ways, 0, whole)
        target = self.state_ids.get(made)
        if target is None:
            target = self.state_ids[made] = len(self.states)
            self.states.append(made)
        self.steps[state << 8 | byte] = target
        return target

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        rank = self.ranks.get(piece)
        if rank is not None:
            return [rank]
        if len(self.states) > MOST_STATES:
            self.forget()
        state, steps, path = 0, self.steps, array("i")
        for byte in piece:
            state = steps.get(state << 8 | byte) or self.step(state, byte)
            path.append(state)
        ids, end = [], len(path)
        while end:
            ids.append(self.states[path[end - 1]][-1])
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def encode_text(self, text: str, split) -> np.ndarray:
        """Token ids of a text, as 32-bit integers; pieces seen before are looked up."""
        return np.frombuffer(b"".join(map(self.packed.__getitem__, split(text))), np.int32)


def decode(ids: np.ndarray, bytes_of: dict[int, bytes]) -> str:
    """Text of token ids; bytes that are no UTF-8 become replacement characters."""
    decoder, parts = codecs.getincrementaldecoder("utf-8")("replace"), []
    for k in range(0, len(ids), BLOCK):
        parts.append(decoder.decode(b"".join(map(bytes_of.__getitem__, ids[k : k + BLOCK].tolist()))))
    parts.append(decoder.decode(b"", True))
    return "".join(parts)


def _machine(content) -> MergeTransducer:
    """This process's transducer for a broadcast rank file."""
    key = id(content.value)
    if key not in _machines:
        _machines.clear()
        _machines[key] = MergeTransducer(parse_ranks(content.value))
    return _machines[key]


def _broadcast(df: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = PIECES,
    decoded: bool = False,
) -> DataFrame:
    """Rows (id, ids): the token ids of each row's whole text; with ``decoded``, also the ``text`` they decode to.

    ``ranks_path`` is a rank file, readable where this is called; tasks get its
    content by broadcast (a fixed few megabytes). A null or empty text has no
    tokens. Null and repeated ids are kept as they are.
    """
    content = _broadcast(docs, ranks_path)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        machine, split = _machine(content), regex.compile(pattern).findall
        found = [machine.encode_text(t or "", split) for t in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int32()))
        columns = {id_column: batch.column("id"), "ids": ids}
        if decoded:
            columns["text"] = pa.array((decode(x, machine.bytes_of) for x in found), pa.string())
        return pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_column].dataType.simpleString()
    columns = {"id": id_column, "text": text_column}
    schema = f"`{id_column}` {kind}, ids array<int>" + ", text string" * decoded
    return map_texts(docs, columns, "text", encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Rows (id, ids, text): the text that each row's token ids stand for. Null ids give an empty text."""
    content = _broadcast(encoded, ranks_path)

    def run(batches):
        bytes_of = {rank: token for token, rank in parse_ranks(content.value).items()}
        for batch in batches:
            ids = batch.column(1)
            lists = (ids.slice(k, 1).flatten().to_numpy(zero_copy_only=False) for k in range(len(ids)))
            text = pa.array([decode(x, bytes_of) for x in lists], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, text], [id_column, "ids", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, text string")
