"""Token ids of texts from public tokenizer files, each distinct chunk of text encoded once.

Texts repeat their words, and a tokenizer's time goes by tokens. So a text is cut before every
space that doesn't follow other white space. No token reaches over such a place: byte-level
vocabularies split there before they merge, and in vocabularies of pieces a space only begins
a piece. The ids of a text are therefore those of its chunks in order.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

CHUNK = re.compile(r" *(?:[^\S ]\s*|\S+)+| +")
#: For byte-level vocabularies alone, which also split after a word, before white space, and after a single line end.
#: An apostrophe doesn't end a word, as it may begin an ending of its own.
BYTE_CHUNK = re.compile(
    r" ?[^\W_]*[0-9A-Za-zÀ-ÖØ-öø-ɏ](?=[\s!-&(-/:-@[-`{-~])| ?[!-&(-/:-@[-`{-~]+(?=\s)|[\t\n\r](?=\S)|" + CHUNK.pattern
)
#: Chunks that the library encodes as one text.
RUN = 500
#: Characters of text looked at together, and chunks that a worker remembers before it starts afresh.
SLICE_CHARS = 4 << 20
KNOWN_CHUNKS = 1 << 19


class ByteVocabulary:
    """A byte-level vocabulary from the JSON text of the tokenizers library."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(description)
        self.model.encode_special_tokens = True  # their strings in a text are ordinary text
        # Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
        special = self.model.get_added_tokens_decoder()
        names = {i: t for t, i in self.model.get_vocab().items()}
        self.tokens = [
            b"" if i in special or i not in names else bytes(byte[c] for c in names[i]) for i in range(max(names) + 1)
        ]
        self.sizes = np.array(list(map(len, self.tokens)), np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]


class PieceVocabulary:
    """A sentencepiece vocabulary with byte fallback, for texts that begin with a space."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece has a space after other text, so texts can't be cut at spaces")
        self.tokens = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.sizes = np.array(list(map(len, self.tokens)), np.int64)
        self.before = len(self.model.encode("x"))

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The model adds a space before the x, whose ids are dropped.
        return [ids[self.before :] for ids in self.model.encode(["x" + t for t in texts], num_threads=1)]


#: A space between two white-space characters, or after one at the end: only there does a cut change a byte-level id.
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")


def turn_space(chunk: str) -> str:
    """Takes off the one space that a chunk begins with, or puts one before it; twice gives the chunk."""
    if chunk[:1] != " ":
        return " " + chunk
    return chunk if chunk[1:2] == " " else chunk[1:]


def split_words(text: str) -> list[str]:
    """Chunks for byte-level vocabularies, each with its space turned: splitting a text at its spaces is fastest."""
    if not text or WIDE_SPACE.search(text):
        return list(map(turn_space, BYTE_CHUNK.findall(text)))
    words = text.split(" ")
    words[0] = " " + words[0]
    return words if len(words[0]) > 1 else words[1:]


def encode_chunks(vocabulary, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks' ids end to end, and how many each has; none where they don't give its text back."""
    starts, ended = [], True
    for n, chunk in enumerate(chunks):
        if ended or chunk[0] != " " or n - starts[-1] == RUN:
            starts.append(n)
        ended = chunk[-1].isspace()
    found = list(chain.from_iterable(vocabulary.encode(["".join(chunks[a:b]) for a, b in zip(starts, [*starts[1:], len(chunks)])])))
    flat = np.array(found, np.int32)
    if b"".join(map(vocabulary.tokens.__getitem__, found)) == "".join(chunks).encode():
        ends = np.cumsum(vocabulary.sizes[flat])
        chunk_ends = np.cumsum([len(c.encode()) for c in chunks], dtype=np.int64)
        return flat, np.diff(np.searchsorted(ends, chunk_ends, "right"), prepend=0)
    if len(chunks) == 1:
        return flat[:0], np.zeros(1, np.int64)
    half = len(chunks) // 2
    (ids, size), (more, sizes) = encode_chunks(vocabulary, chunks[:half]), encode_chunks(vocabulary, chunks[half:])
    return np.r_[ids, more], np.r_[size, sizes]


class KnownChunks:
    """Numbers the distinct chunks of texts; ``learn`` gets the new ones, ``forget`` is told to start afresh."""

    def __init__(
        self, learn: Callable[[list[str]], None], forget: Callable[[], None],
        cut: Callable[[str], list[str]] = CHUNK.findall, most: int | None = None, slice_chars: int | None = None,
    ):
        self.most, self.slice_chars = most or KNOWN_CHUNKS, slice_chars or SLICE_CHARS
        self.learn, self.forget, self.cut = learn, forget, cut
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.known = 0

    def slices(self, texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first, last, numbers, sizes): the chunks of texts[first:last] end to end, and how many each text has."""
        first = 0
        while first < len(texts):
            if len(self.number) > self.most:
                self.number, self.known = defaultdict(count().__next__), 0
                self.forget()
            rows, chars, last = [], 0, first
            while last < len(texts) and chars < self.slice_chars:
                rows.append(self.cut(texts[last] or ""))
                chars += len(texts[last] or "")
                last += 1
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(rows)), np.int32, sizes.sum())
            if len(self.number) > self.known:
                self.learn(list(islice(self.number, self.known, None)))
                self.known = len(self.number)
            yield first, last, numbers, sizes
            first = last


def share(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's bytes for all workers; its size doesn't depend on the corpus."""
    return spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path).first()["content"]))
