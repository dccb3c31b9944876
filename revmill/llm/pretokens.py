"""Tokenize each distinct pre-token once instead of tokenizing every text in full.

A BPE tokenizer first splits text into pre-tokens and never merges across them. This module splits
text only where the adjacent bytes guarantee a pre-token boundary, so tokenizing the pieces gives
exactly the same ids as tokenizing the whole text. A piece is nearly always one pre-token; ambiguous
boundaries are left for the tokenizer library to split. Text is not split at all if the tokenizer's
pre-tokenization scheme is unrecognized.
"""

from __future__ import annotations

import codecs
import json
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revmill.llm.arrays import to_binary_array, to_ragged_bytes, to_bytes_list
from revmill.llm.tasks import byte_lengths
from revmill.llm.words import WHITESPACE, EncodedWords, is_any_of

ID_BYTES = 4
CACHE_BYTES = 32 << 20
MAX_CACHED_PRETOKEN_BYTES = 48
# Overhead per cache entry, excluding its pre-token and ids: two offsets and a count.
ENTRY_BYTES = 20

# Tokenizer config for a word split that drops whitespace, and the normalisers that do not change
# its boundaries.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}

# Byte-level vocabularies map each visible byte to its Latin-1 character, and the remaining bytes
# to consecutive code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
ALPHANUMERIC = (string.ascii_letters + string.digits).encode()


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` (.json) or SentencePiece (.model) file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read the file on the driver; executors receive it by broadcast."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.suffix, file.read_bytes())


@dataclass(frozen=True)
class PretokenizerConfig:
    """The splitting and normalisation rules of a supported tokenizer."""

    punctuation: bytes
    keeps_spaces: bool
    lowers_case: bool

    @classmethod
    def of(cls, settings: dict) -> PretokenizerConfig | None:
        """Parse a tokenizer file's settings, returning None if they are unsupported."""
        normalisers = _get_stage_steps(settings.get("normalizer"), "normalizers")
        *splits, last_step = _get_stage_steps(
            settings.get("pre_tokenizer"), "pretokenizers"
        ) or [{}]
        uses_byte_level_regex = (
            not normalisers and not splits and last_step.get("use_regex", False)
        )
        uses_word_split = splits == [WORD_SPLIT] and all(
            step in WORD_NORMALISERS for step in normalisers
        )
        if not (
            BYTE_LEVEL.items() <= last_step.items()
            and (uses_byte_level_regex or uses_word_split)
        ):
            return None
        added_tokens = settings.get("added_tokens", [])
        if not all(map(_is_self_contained, added_tokens)):
            return None
        reserved_chars = "".join(token["content"] for token in added_tokens)
        punctuation = "".join(
            char for char in string.punctuation if char not in reserved_chars
        )
        return cls(
            punctuation.encode(),
            uses_byte_level_regex,
            {"type": "Lowercase"} in normalisers,
        )

    def spell(self, word: str) -> str:
        """Normalise and byte-level encode a ``PLAIN_WORD_PATTERN`` match for the tokenizer's model."""
        word = word if self.keeps_spaces else word.lstrip()
        word = word.lower() if self.lowers_case else word
        return codecs.charmap_decode(word.encode(), "strict", BYTE_ALPHABET)[0]


class TokenIdCache:
    """An LFU cache of token ids for short pre-tokens, in flat arrays totalling at most ``max_bytes``."""

    def __init__(self, max_bytes: int) -> None:
        self._limit = max_bytes
        self._pretokens = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    @property
    def size(self) -> int:
        """The current cache size in bytes."""
        return self._pretokens.nbytes + self._ids.nbytes + self._uses.nbytes

    def get(
        self, pretokens: pa.Array, compute_ids: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed ids of distinct pre-tokens, calling ``compute_ids`` for cache misses."""
        # Build the hash table on the few requested pre-tokens, so the cache needs no index.
        request_indices = (
            pc.index_in(self._pretokens, value_set=pretokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        self._uses[hits] += 1
        positions = np.full(len(pretokens), -1)
        positions[request_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(hits) + np.arange(len(misses))
        new_pretokens = pretokens.take(misses)
        new_ids = compute_ids(new_pretokens)
        ids = pa.concat_arrays([self._ids.take(hits), new_ids]).take(positions)
        is_cacheable = byte_lengths(new_pretokens) <= MAX_CACHED_PRETOKEN_BYTES
        self._add(new_pretokens.filter(is_cacheable), new_ids.filter(is_cacheable))
        return ids

    def _add(self, pretokens: pa.Array, ids: pa.Array) -> None:
        self._pretokens = pa.concat_arrays([self._pretokens, pretokens])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._uses = np.append(self._uses, np.ones(len(ids), np.int32))
        if self.size > self._limit:
            frequency_order = np.argsort(-self._uses, kind="stable")
            sizes = (
                byte_lengths(self._pretokens) + byte_lengths(self._ids) + ENTRY_BYTES
            )
            keep_indices = np.sort(
                frequency_order[
                    np.cumsum(sizes[frequency_order]) <= self._limit * 3 // 4
                ]
            )
            self._pretokens = self._pretokens.take(keep_indices)
            self._ids, self._uses = (
                self._ids.take(keep_indices),
                self._uses[keep_indices],
            )


class CachedEncoder:
    """A tokenizer with a bounded pre-token cache.

    It does not add special tokens, truncate or pad. Special tokens that appear in the text are
    encoded as their ids, matching the libraries' default behaviour.
    """

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = CACHE_BYTES) -> None:
        self._cache = TokenIdCache(cache_bytes)
        if vocabulary.suffix == ".model":
            self._splitting = None
            self._tokenize = SentencePieceProcessor(
                model_proto=vocabulary.content
            ).encode
        else:
            self._splitting = PretokenizerConfig.of(json.loads(vocabulary.content))
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            self._tokenize = _make_tokenize_fn(tokenizer, self._splitting)

    def split(self, texts: pa.Array) -> EncodedWords:
        """Split texts into pre-tokens, preserving every byte. Null texts produce no pre-tokens."""
        data, offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splitting and len(data):
            is_boundary[1:-1] = _find_safe_boundaries(data, self._splitting.punctuation)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return EncodedWords.of(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed 32-bit ids of distinct pre-tokens, tokenizing only cache misses."""
        return self._cache.get(pretokens, self._tokenize_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids."""
        pretokens = self.split(texts)
        data, offsets = to_ragged_bytes(
            self.packed_ids(pretokens.vocabulary).take(pretokens.codes)
        )
        return data.view(np.int32), offsets[pretokens.bounds] // ID_BYTES

    def _tokenize_each(self, pretokens: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for pretoken in to_bytes_list(pretokens):
            ids.fromlist(self._tokenize(pretoken.decode(errors="replace")))
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, np.int32), np.array(offsets))


@lru_cache(maxsize=1)
def get_worker_encoder(vocabulary: Vocabulary) -> CachedEncoder:
    """Return the worker process's encoder, whose cache is reused across tasks."""
    return CachedEncoder(vocabulary)


def _find_safe_boundaries(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries between adjacent bytes.

    A boundary is guaranteed where whitespace follows a visible character, where punctuation follows
    a letter or digit, and after a single newline between visible characters.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # In UTF-8, non-ASCII whitespace starts with the lead byte C2, E1, E2 or E3.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_three_byte_lead = (data >= 0xE4) & (data <= 0xEF)
    ends_visible = is_visible.copy()
    ends_visible[1:] |= is_two_byte_lead[:-1]
    ends_visible[2:] |= is_three_byte_lead[:-2]
    ends_alphanumeric = is_any_of(data, ALPHANUMERIC).copy()
    # Every character with lead byte C3 is a letter, except the multiplication and division signs.
    ends_alphanumeric[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    )

    is_boundary = ends_visible[:-1] & is_any_of(data[1:], WHITESPACE)
    is_boundary |= ends_alphanumeric[:-1] & is_any_of(data[1:], punctuation)
    is_boundary[1:] |= (
        ends_visible[:-2] & (data[1:-1] == 0x0A) & (is_visible | is_two_byte_lead)[2:]
    )
    return is_boundary


def _make_tokenize_fn(
    tokenizer: Tokenizer, config: PretokenizerConfig | None
) -> Callable[[str], list[int]]:
    """Build a tokenize function that passes plain words directly to the model, a 4x faster path."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def tokenize(piece: str) -> list[int]:
        if config and PLAIN_WORD_PATTERN.fullmatch(piece):
            return [token.id for token in model.tokenize(config.spell(piece))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return tokenize


def _is_self_contained(token: dict) -> bool:
    """Return whether an added token is context-independent and cannot occur inside a plain word."""
    is_context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_dependent
        and re.fullmatch(r"[<\[][!-~]+", token["content"]) is not None
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
