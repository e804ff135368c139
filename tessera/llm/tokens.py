"""Turning texts into token ids with a saved tokenizer, inside Spark tasks."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, models, pre_tokenizers

#: How byte-level tokenizers cut a text before they look for ids: words, English endings, numbers, signs, white space.
PIECES = r" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
ANY_PIECES = regex.compile(PIECES.format(letters=r"\p{L}", numbers=r"\p{N}", spaces=r"\s"))
#: The same for texts of characters up to U+00FF, which the standard module reads in half the time.
LATIN_PIECES = re.compile(PIECES.format(letters="A-Za-zªµºÀ-ÖØ-öø-ÿ", numbers="0-9²³¹¼-¾", spaces=r" \t-\r\x85\xA0"))
BEYOND_LATIN = re.compile("[^\x00-\xff]")


def byte_signs() -> dict[int, str]:
    """The visible sign that stands for each byte in a byte-level vocabulary: its own, or one from U+0100 on."""
    hidden = [b for b in range(256) if b == 0x20 or not chr(b).isprintable()]
    return {b: chr(b) for b in range(256)} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceIds(dict):
    """Ids of pieces, asked of the tokenizer's model once and remembered as long as there is room."""

    def __init__(self, model: models.Model, room: int):
        super().__init__()
        self.model, self.room, self.signs = model, room, byte_signs()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            signs = piece.replace(" ", self.signs[0x20])
        else:
            signs = piece.encode().decode("latin-1").translate(self.signs)
        ids = array("I", [token.id for token in self.model.tokenize(signs)]).tobytes()
        size = sys.getsizeof(piece) + sys.getsizeof(ids) + 100  # and its place in the dictionary
        if size <= self.room:
            self.room -= size
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, as little-endian 32-bit ids.

    Strings of the tokenizer's added tokens inside a text get their own ids. A
    byte-level tokenizer gives each piece of the text between them the same ids
    wherever it stands, so its model is asked once for each piece.
    ``memo_bytes`` bounds the memory for that; pieces met later are looked up
    again each time. Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str, memo_bytes: int = 96 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        model, cut = self.tokenizer.model, self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder()
        plain = not any(t.single_word or t.lstrip or t.rstrip for t in added.values())
        self.by_piece = plain and isinstance(model, models.BPE) and self.tokenizer.normalizer is None and isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space
        self.added = {token.content: array("I", [number]).tobytes() for number, token in added.items()}
        # the longest one counts where several begin
        self.cut_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.ids = PieceIds(model, memo_bytes)

    def _plain(self, text: str) -> bytes:
        pieces = ANY_PIECES if BEYOND_LATIN.search(text) else LATIN_PIECES
        return b"".join(map(self.ids.__getitem__, pieces.findall(text)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        if self.cut_added is None:
            return [self._plain(text) for text in texts]
        # every second part is an added token
        return [b"".join([self.added[p] if i % 2 else self._plain(p) for i, p in enumerate(self.cut_added.split(text))]) for text in texts]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for each tokenizer and Python worker, kept from task to task."""
    return TextEncoder(definition)


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's content, read where the job is planned and sent to the tasks with their function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def text_slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(lengths):
            if total and total + n > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if batch.num_rows > start:
            yield batch.slice(start)
