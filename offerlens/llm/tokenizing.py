"""Batch tokenization with a ``tokenizers`` file, several times faster than encoding one text at a time.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers, the layout that
training code memory-maps.
"""

import os
import re
import string
from array import array
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from offerlens.llm.tasks import sizes_to_bounds, flatten, unflatten
from offerlens.llm.word_cache import WordCache, interleave

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_PLAIN_WORD_LENGTH = 40
_WORDS_PER_CALL = 256

_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" \n,."))
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
# Most words are "plain": Latin letters with an optional leading space.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]{{1,{_MAX_PLAIN_WORD_LENGTH}}}")
# Covers every kind of boundary that ``find_word_boundaries`` detects.
_PROBE_TEXT = "One, two.\nThree  four! \n\n5,6.7 it's é. ß, да 字 x...\ny,'s - z"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, which is a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the ``bounds`` of UTF-8 texts plus the byte offsets at which a word-splitting tokenizer always splits.

    Boundaries fall before a space or line feed that follows a visible character, and before a comma or period that
    follows a letter or digit. Characters that cannot be classified from their leading bytes are skipped.
    """
    delimiter_pos = np.flatnonzero(_IS_WORD_DELIMITER.take(data))
    prev1, prev2, prev3 = (
        data.take(delimiter_pos - lag, mode="wrap") for lag in (1, 2, 3)
    )
    # Characters with lead byte 0xC3 are accented Latin letters, except for the signs × and ÷.
    after_alnum = _IS_ALPHANUMERIC.take(prev1) | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    # Non-ASCII whitespace has lead byte 0xC2 or 0xE1 to 0xE3.
    after_visible = ((prev1 > 0x20) & (prev1 < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    after_visible |= (prev3 == 0xE0) | ((prev3 >= 0xE4) & (prev3 <= 0xEF))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_pos] = after_alnum | (
        after_visible & (data.take(delimiter_pos) <= 0x20)
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Batch encoder that caches token ids per word and calls the tokenizer only on cache misses.

    Output matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding. Falls back to
    encoding whole texts if the tokenizer does not split at every boundary from ``find_word_boundaries``.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits_at_words = _splits_at_words(self.tokenizer)
        self._spelling = (
            _build_plain_char_map(self.tokenizer) if self.splits_at_words else None
        )
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text. Texts may be strings or UTF-8 bytes and must not be null."""
        data, bounds = flatten(texts)
        splits = (
            find_word_boundaries(data, bounds)
            if self.splits_at_words
            else np.unique(bounds)
        )
        words = unflatten(data, splits).dictionary_encode()
        ids, word_bounds = flatten(
            self._cache.values_of(words.dictionary, self._encode_new).take(
                words.indices
            ),
            TOKEN_ID_DTYPE,
        )
        return unflatten(ids, word_bounds[np.searchsorted(splits, bounds)])

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with ``eos_id`` appended to each text, and the text offsets in it."""
        ids, bounds = flatten(self.encode(texts), TOKEN_ID_DTYPE)
        return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))

    def _encode_new(self, words: pa.BinaryArray) -> pa.BinaryArray:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        is_plain = np.array(
            [bool(self._spelling and _PLAIN_WORD.fullmatch(text)) for text in texts],
            bool,
        )
        non_plain_chunks = np.array_split(
            texts[~is_plain], (~is_plain).sum() // _WORDS_PER_CALL + 1
        )
        non_plain_ids = pa.concat_arrays(
            [self._encode_any(chunk) for chunk in non_plain_chunks]
        )
        return interleave(is_plain, self._encode_plain(texts[is_plain]), non_plain_ids)

    def _encode_plain(self, words: np.ndarray) -> pa.BinaryArray:
        """Call the tokenizer's model directly, as normalization and pre-tokenization take twice as long as merging."""
        ids = array("I")
        bounds = [0]
        tokenize = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        for word in words:
            ids.extend(map(get_id, tokenize(word.translate(self._spelling))))
            bounds.append(len(ids))
        return unflatten(np.array(ids, TOKEN_ID_DTYPE), bounds)

    def _encode_any(self, words: np.ndarray) -> pa.BinaryArray:
        [encoding] = self.tokenizer.encode_batch(
            [list(words)], is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return unflatten(np.array(encoding.ids, TOKEN_ID_DTYPE), sizes_to_bounds(sizes))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's cached encoder for the given tokenizer file contents."""
    return Encoder(definition)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenization is unaffected by first splitting the text with ``find_word_boundaries``."""
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or _IS_WORD_DELIMITER[list(token.content.encode())].any()
        ):
            return False
    if tokenizer.pre_tokenizer is None:
        return False
    data, bounds = flatten(pa.array([_PROBE_TEXT]))
    pieces = unflatten(data, find_word_boundaries(data, bounds)).to_pylist()
    return [
        word for piece in pieces for word in _pre_tokenize(piece.decode(), tokenizer)
    ] == _pre_tokenize(_PROBE_TEXT, tokenizer)


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table from plain-word characters to their normalized, pre-tokenized form.

    Return None unless plain words reach the model unsplit and are mapped character by character.
    """
    if any(
        _PLAIN_WORD.fullmatch(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    char_map = {
        ord(letter): "".join(_pre_tokenize(letter, tokenizer)) for letter in _LETTERS
    }
    char_map[ord(" ")] = "".join(_pre_tokenize(" a", tokenizer)).removesuffix(
        char_map[ord("a")]
    )
    probes = [_LETTERS, f" {_LETTERS[::-1]}", " " + "a" * _MAX_PLAIN_WORD_LENGTH]
    return (
        char_map
        if all(
            _pre_tokenize(word, tokenizer) == [word.translate(char_map)]
            for word in probes
        )
        else None
    )


def _pre_tokenize(text: str, tokenizer: Tokenizer) -> list[str]:
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
