"""Encode text with a pretrained tokenizer, packing the token ids into a binary value as little-endian uint32."""

import os
import re
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from venuemill.llm.texts import split_words

ID_TYPE, ID_BYTES = "<u4", 4
# Common words appear early, so the cache does not evict entries when full.
_MAX_CACHED_WORDS = 650_000
_LETTER, _PUNCTUATION = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER * bytes([byte]).isalpha() + _PUNCTUATION * (byte in b".,;:!?")
    for byte in range(256)
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")
# Detects tokenizers that cannot encode word by word: those that preserve whitespace, merge tokens across whitespace or
# with trailing punctuation, or split a run of letters during pre-tokenization.
_PROBE_TEXT = f"One of the things, e.g. in the U.S. etc. is:  it's\n\n1 2\tof theEnd!? {_LATIN_LETTERS} said so. ".encode()


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _separate_punctuation(text: bytes) -> bytes:
    """Insert a space between an ASCII letter and any trailing punctuation."""
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    split_offsets = (
        np.flatnonzero(
            (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _PUNCTUATION)
        )
        + 1
    )
    return b" ".join(
        [text[start:end] for start, end in pairwise([0, *split_offsets.tolist(), None])]
    )


class CachingEncoder:
    """A ``tokenizers`` wrapper that caches token ids per word if the tokenizer encodes words independently.

    Encoding each distinct word only once is several times faster. Words of Latin letters are passed directly to the
    tokenizer's model, using a character mapping precomputed from the normalizer and pre-tokenizer. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # A task has one core, and each extra thread would allocate its own cache and heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end = _pack_ids([end_id])
        self._known = {}
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        self.by_word = self._encode_by_word([_PROBE_TEXT]) == [
            self._encode(_PROBE_TEXT)
        ]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's packed token ids followed by ``end_id``. No other special tokens are added."""
        return [
            ids + self._end
            for ids in (
                self._encode_by_word(texts)
                if self.by_word
                else map(self._encode, texts)
            )
        ]

    def _spelling(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _encode(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    def _encode_word(self, word: bytes) -> bytes:
        if _LATIN_WORD.fullmatch(decoded := word.decode(errors="replace")):
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(
                        decoded.translate(self._spellings)
                    )
                ]
            )
        else:
            ids = self._encode(word)
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known[word] = ids
        return ids

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        words = split_words(
            [_separate_punctuation(text) for text in texts], lower=False
        )
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = [
            self._known.get(word) or self._encode_word(word) for word in vocabulary
        ]
        _, offsets, ids = (
            pa.array(encoded_words, pa.large_binary()).take(words.ids).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[words.bounds].tolist()
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds)]
