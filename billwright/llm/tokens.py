"""Encoding whole texts with a public tokenizer inside Spark tasks.

Most of a tokenizer's time goes into words it has met before. Where its tokens
never cross white space, each word is encoded once per task and looked up from
then on; the memory for this is bounded, and mostly freed when the task ends, since
Spark keeps idle workers. Other tokenizers encode text by text.
The tokenizer's file is read on the driver and sent along, so executors need no
copy of it.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

MEMO_WORDS = 300_000
KEPT_WORDS = 80_000
ID_BYTES = 4
_PACKS_IDS = array("I").itemsize == ID_BYTES and sys.byteorder == "little"
# Characters whose lower case and letter class no Unicode version or context changes.
_LATIN_END = "\u0180"
_LATIN_MAX = ord(_LATIN_END)
_LATIN = "".join(c for c in map(chr, range(0x21, _LATIN_MAX)) if c.isprintable())
_NOT_SPACE_TO_TOKENIZERS = "\x1c\x1d\x1e\x1f"
# Where str.split splits, by code point; no white space lies beyond.
_SPACE = np.array([chr(c).isspace() for c in range(0x3001)] + [False])


def default_tokenizer() -> str:
    """The tokenizer file used unless a caller names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    if not _PACKS_IDS:
        raise RuntimeError("a little-endian machine with 32-bit integers is needed")
    return array("I", ids).tobytes()


class _Memo(dict):
    """Remembers what ``make`` returned; when full, forgets what was not asked for lately."""

    def __init__(self, make):
        self.make, self.older = make, {}

    def __missing__(self, key):
        if len(self) >= MEMO_WORDS:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def forget(self) -> None:
        """Keep only the words met first, which are the most common ones."""
        first = dict(islice((self.older or self).items(), KEPT_WORDS))
        self.older = {}
        self.clear()
        self.update(first)


def _byte_letters(split) -> dict[int, str]:
    """How a byte-level tokenizer writes each byte, asked of the tokenizer itself."""
    text = "".join(map(chr, range(0x21, 0x800)))
    shown = "".join(piece for piece, _ in split(text))
    data = text.encode()
    return dict(zip(data, shown, strict=True)) if len(data) == len(shown) else {}


class TextEncoder:
    """Token ids of whole texts, without special tokens, as packed bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.unusual = [*_NOT_SPACE_TO_TOKENIZERS,
                        *(t["content"] for t in spec.get("added_tokens") or [])]
        self.normalize = getattr(self.tokenizer.normalizer, "normalize_str", None)
        self.split = getattr(self.tokenizer.pre_tokenizer, "pre_tokenize_str", None)
        self.by_word = bool(self.normalize and self.split) and [
            piece for piece, _ in self.split("a b\nc")] == ["a", "b", "c"]
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = (steps[0].get("pattern") or {}).get("Regex")
        self.find, self.letters, self.keeps_letters = None, {}, False
        if self.by_word and pattern and [s.get("type") for s in steps] == ["Split", "ByteLevel"]:
            self.letters = _byte_letters(ByteLevel(False, use_regex=False).pre_tokenize_str)
            find = regex.compile(pattern).findall
            # Latin words skip the tokenizer's slower steps if both ways agree on all letters.
            if self.normalize(_LATIN) == _LATIN.lower() and [
                    self._as_bytes(p) for p in find(_LATIN.lower())] == [
                    p for p, _ in self.split(_LATIN.lower())]:
                self.find = find
                letters = "".join(filter(str.isalpha, _LATIN.lower()))
                self.keeps_letters = find(letters) == [letters]
        # Bytes of each token, and the characters that the tokenizer's normal form keeps as long.
        vocabulary = self.tokenizer.get_vocab()
        ending = (spec.get("model") or {}).get("end_of_word_suffix") or ""
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [
            len(token.removesuffix(ending)) for token in vocabulary]
        self.same_length = np.array([bool(self.find) and len(self.normalize(c).encode())
                                     == len(c.encode()) for c in map(chr, range(_LATIN_MAX))]
                                    + [False])
        self.pieces = _Memo(lambda p: pack_ids([t.id for t in self.tokenizer.model.tokenize(p)]))
        self.words = _Memo(self._encode_word)
        self.word_spans = _Memo(lambda w: pack_ids(
            [edge for span in self._offsets(w) for edge in span]))

    def forget(self) -> None:
        """Free most of the memory that known words take."""
        for memo in (self.pieces, self.words, self.word_spans):
            memo.forget()
        pa.default_memory_pool().release_unused()

    def _as_bytes(self, piece: str) -> str:
        return piece if piece.isascii() else piece.encode().decode("latin-1").translate(
            self.letters)

    def _encode_word(self, word: str) -> bytes:
        pieces = self.pieces
        if self.find and (word.isascii() or max(word) < _LATIN_END) and word.isprintable():
            word = word.lower()
            if self.keeps_letters and word.isalpha():
                return pieces[self._as_bytes(word)]
            return b"".join([pieces[self._as_bytes(p)] for p in self.find(word)])
        return b"".join([pieces[p] for p, _ in self.split(self.normalize(word))])

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(c in text for c in self.unusual):
            return self._encode_whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))

    def _offsets(self, text: str) -> list[tuple[int, int]]:
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def spans(self, text: str) -> np.ndarray:
        """A (start, end) row for each token of the text, in characters."""
        if not self.by_word or any(c in text for c in self.unusual):
            return np.array(self._offsets(text), np.int64).reshape(-1, 2)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        space = _SPACE[np.minimum(codes, len(_SPACE) - 1)]
        if (space | self.same_length[np.minimum(codes, _LATIN_MAX)]).all():
            # The tokens' bytes follow one another on the text's, white space left out.
            solid = np.flatnonzero(~space)
            character = np.repeat(solid, np.where(codes[solid] < 0x80, 1, 2))
            widths = self.widths[np.frombuffer(self.encode(text), "<u4")]
            ends = np.cumsum(widths)
            if widths.sum() == len(character):
                return np.stack([character[ends - widths], character[ends - 1] + 1], axis=1)
        starts = np.flatnonzero(~space & np.append(True, space)[:-1])
        found = list(map(self.word_spans.__getitem__, text.split()))
        counts = np.fromiter(map(len, found), np.int64, len(found)) // (2 * ID_BYTES)
        within = np.frombuffer(b"".join(found), "<u4").astype(np.int64).reshape(-1, 2)
        return within + np.repeat(starts, counts)[:, None]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    return TextEncoder(definition)


def tokenizer_definition(tokenizer_file: str | None = None) -> str:
    """The text of a tokenizer file."""
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str | None = None,
              end_id: int | None = None) -> Column:
    """Binary column: a text's ids as little-endian 32-bit integers; null encodes as empty.

    ``end_id`` is appended to every text.
    """
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_file))
    end = b"" if end_id is None else pack_ids([end_id])

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(definition.value)
        try:
            for texts in batches:
                yield pa.array([known.encode(t.as_py() or "") + end for t in texts], pa.binary())
        finally:
            known.forget()

    return encode(text)
