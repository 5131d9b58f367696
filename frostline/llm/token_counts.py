"""Token counts of documents, with huge documents encoded in overlapping chunks.

A byte-level vocabulary first splits text into pieces (words, numbers, runs of
signs or of space) and then encodes every piece by itself. The splitting rule
looks only forward, so once two encodings have a piece boundary at the same
place they agree on everything after it. That is what makes a splice safe: a
long document is encoded in chunks that overlap, and each pair of chunks is
joined at a boundary both of them have. When the overlap holds no common
boundary (one endless word, say) it is widened until there is one, at the
latest where the earlier chunk itself was spliced in.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from frostline.llm.batches import map_texts

#: How byte-level vocabularies of this family split text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A boundary this close to a chunk's cut end may move once more text is seen.
LOOKAHEAD = 4
#: Pieces whose token counts a task remembers.
REMEMBERED = 500_000

_encoders: dict[int, ChunkEncoder] = {}


class ChunkEncoder:
    """Splits a chunk into pieces and counts the tokens of each.

    The pieces are encoded by the tokenizer library; counts of pieces seen
    before are remembered. Special strings in a text are one token each, as the
    library treats them by default.
    """

    #: Bytes that stand for themselves in a byte-level vocabulary; the others follow from 256 on.
    PLAIN = (*range(33, 127), *range(161, 173), *range(174, 256))

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")
        self.special_strings = specials
        self.margin = max([LOOKAHEAD, *map(len, specials)])
        self.split = regex.compile(PIECES).findall
        shifted = (b for b in range(256) if b not in self.PLAIN)
        self.letters = {b: b for b in self.PLAIN} | {b: 256 + k for k, b in enumerate(shifted)}
        self.known = {s: 1 for s in specials}

    def pieces(self, chunk: str) -> list[str]:
        if not any(s in chunk for s in self.special_strings):
            return self.split(chunk)
        parts = self.specials.split(chunk)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self.split(part))]

    def counts(self, pieces: list[str]) -> list[int]:
        known = self.known
        found = list(map(known.get, pieces))
        if None in found:
            if len(known) > REMEMBERED:
                known.clear()
                known.update((s, 1) for s in self.special_strings)
            encode = self.library.model.tokenize
            for piece in set(pieces).difference(known):
                known[piece] = len(encode(piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)))
            found = list(map(known.__getitem__, pieces))
        return found

    def count(self, text: str, chunk_chars: int, overlap_chars: int) -> int:
        """Tokens of a whole text, encoded ``chunk_chars`` at a time."""
        if len(text) <= chunk_chars:
            return sum(self.counts(self.pieces(text)))
        total, begin, end = 0, 0, chunk_chars
        starts, counts = self.encoded(text, begin, end)
        while end < len(text):
            # every boundary of the earlier chunk that later text cannot move
            stable = {p: k for k, p in enumerate(starts) if p <= end - self.margin}
            overlap, at = overlap_chars, None
            while at is None:
                again = max(begin, end - overlap)
                # as long as what it starts over, so that endless pieces double instead of creeping on
                after = min(len(text), end + max(chunk_chars, end - again))
                next_starts, next_counts = self.encoded(text, again, after)
                if again == begin:
                    at = begin
                else:
                    at = next((p for p in next_starts if p in stable), None)
                overlap *= 2
            total += sum(counts[: stable[at]])
            keep = next_starts.index(at)
            starts, counts, begin, end = next_starts[keep:], next_counts[keep:], at, after
        return total + sum(counts)

    def encoded(self, text: str, begin: int, end: int) -> tuple[list[int], list[int]]:
        """Where the pieces of ``text[begin:end]`` start in the text, and their token counts."""
        pieces = self.pieces(text[begin:end])
        return list(accumulate(map(len, pieces[:-1]), initial=begin)), self.counts(pieces)


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Rows (id, n_bytes, n_tokens), one for each row of ``docs``.

    ``vocabulary_path`` is a tokenizer library's JSON file of a byte-level
    vocabulary, readable where this is called; tasks get its content by
    broadcast (a fixed few megabytes). A null text counts as empty and has no
    tokens; null and repeated ids are kept as they are.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = id(vocabulary.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = ChunkEncoder(vocabulary.value)
        encoder = _encoders[key]
        tokens = [encoder.count(t or "", chunk_chars, overlap_chars) for t in batch.column("text").to_pylist()]
        size = pc.fill_null(pc.binary_length(batch.column("text")).cast(pa.int64()), 0)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), size, pa.array(tokens, pa.int64())], [id_column, "n_bytes", "n_tokens"]
        )

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(
        docs,
        {"id": id_column, "text": text_column},
        "text",
        count,
        f"`{id_column}` {kind}, n_bytes long, n_tokens long",
    )
