"""Token ids of whole texts, from a ``tokenizers`` vocabulary file, for use inside tasks.

Subword tokenizers never merge across words, and most words are frequent. So a task cuts texts at word ends,
has the tokenizer encode each distinct piece once, and puts the ids together again with array operations.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopsignal.llm.words import (
    Texts,
    counts_to_bounds,
    slice_texts,
    to_binary,
    to_utf8_buffer,
)
from shopsignal.operators.arrays import concat_ranges

TOKEN_DTYPE = np.dtype("<u4")

# Text whose pieces are looked up together, and the memory that remembered pieces may take.
_LOOKUP_BYTES = 8 << 20
_MEMORY_BYTES = 24 << 20

# Kinds of byte. A text is cut between a visible character and white space, and between a letter and a stop.
_LETTER, _VISIBLE, _STOP, _SPACE = 1, 2, 4, 8
_BYTE_CLASS_TABLE = bytes(
    _LETTER * bytes([byte]).isalpha()
    | _VISIBLE * (byte > 0x20 and byte != 0x7F)
    | _STOP * (byte in b".,;:!?#$%&*)")
    | _SPACE * (byte in b" \n")
    for byte in range(256)
)

# The last byte but one in the UTF-8 of every white space character beyond ASCII.
_UNICODE_SPACE_BYTE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# The letters of Latin-1, which stay single letters under any change of case.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN1_WORD_PATTERN = re.compile(f" ?[{_LATIN1_LETTERS}]+")
_PROBE_TEXT = (
    "It's a test.\n\nTwo  spaces, e.g.,3.5 or 1,000... (ok)! A&b;"
    "  \nNaïve café,   end.\n 'x' y.z of the 世界 "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, and the id that is appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Read the file ``name`` in ``folder``, by default ``TOKENIZER_DIR``. Executors don't need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def largest_id(self) -> int:
        """The greatest id that a document can hold."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


def _split_at_word_ends(texts: Texts) -> tuple[pa.BinaryArray, np.ndarray]:
    """The texts cut at word ends, and the bounds of each text among the pieces."""
    data, text_bounds = to_utf8_buffer(texts)
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = kinds[:-1] & (kinds[1:] >> 2)
    after_wide = np.flatnonzero(is_cut[1:] & (data >= 0x80)) + 1
    is_cut[after_wide[_UNICODE_SPACE_BYTE_MASK[data[after_wide - 2]]]] = False
    is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary(data, cuts), np.searchsorted(cuts, text_bounds)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by the end id.

    A tokenizer that encodes a trial text differently in pieces is given whole texts instead.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, TOKEN_DTYPE)
        self._bounds = np.zeros(1, np.int64)
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._spelled(letter) for letter in _LATIN1_LETTERS
        }
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))

        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        trial = " ".join([_PROBE_TEXT, *added, _LATIN1_LETTERS])
        in_pieces = (
            self._piece_ids(piece.decode())
            for piece in _split_at_word_ends(pa.array([trial]))[0].to_pylist()
        )
        self._cuts_safely = self._text_ids(trial) == list(
            chain.from_iterable(in_pieces)
        )

    def _spelled(self, text: str) -> str:
        """``text`` as the tokenizer hands it to its subword model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if splitter is None
            else "".join(part for part, _ in splitter.pre_tokenize_str(text))
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _piece_ids(self, piece: str) -> list[int]:
        # A plain word needs no splitting, which is most of the tokenizer's cost.
        if _LATIN1_WORD_PATTERN.fullmatch(piece):
            return [
                token.id
                for token in self._model.tokenize(piece.translate(self._spelling))
            ]
        return self._text_ids(piece)

    def _tokenize(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        ids_of = self._piece_ids if self._cuts_safely else self._text_ids
        ids, counts = [], []
        for part in slice_texts(pieces, 1 << 12):
            lists = [
                ids_of(piece.decode(errors="replace"))
                for piece in pieces[part].to_numpy(zero_copy_only=False)
            ]
            ids.append(np.fromiter(chain.from_iterable(lists), TOKEN_DTYPE))
            counts.append(np.fromiter(map(len, lists), np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def _cut(self, texts: Texts) -> tuple[pa.BinaryArray, np.ndarray]:
        return (
            _split_at_word_ends(texts)
            if self._cuts_safely
            else (to_binary(*to_utf8_buffer(texts)), np.arange(len(texts) + 1))
        )

    def _numbered(self, pieces: list[pa.BinaryArray]) -> pa.ChunkedArray:
        """The number of each piece among the known ones, after encoding those that are new."""
        while (
            self._known.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMORY_BYTES
        ):
            # The pieces that were met first are mostly the frequent ones.
            half = len(self._known) // 2
            self._known, self._bounds = self._known[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]
        known = len(self._known)
        chunks = pc.dictionary_encode(pa.chunked_array([self._known, *pieces])).chunks
        if chunks:
            self._known = chunks[-1].dictionary
        ids, counts = self._tokenize(self._known[known:])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(counts)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return pa.chunked_array([chunk.indices for chunk in chunks], pa.int32())[known:]

    def encode(self, texts: Texts) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For consecutive slices of ``texts``: the slice, all of its ids, and the bounds of each text in them."""
        for group in slice_texts(texts, _LOOKUP_BYTES):
            parts = [
                slice(group.start + part.start, group.start + part.stop)
                for part in slice_texts(texts[group])
            ]
            cut = [self._cut(texts[part]) for part in parts]
            numbers = self._numbered([pieces for pieces, _ in cut])
            for part, (pieces, piece_bounds) in zip(parts, cut):
                own = numbers[: len(pieces)].to_numpy()
                numbers = numbers[len(pieces) :]
                starts = self._bounds[own]
                counts = self._bounds[own + 1] - starts
                bounds = counts_to_bounds(counts)[piece_bounds]
                ids = np.insert(
                    self._ids[concat_ranges(starts, counts)], bounds[1:], self._end_id
                )
                yield part, ids, bounds + np.arange(len(bounds))
