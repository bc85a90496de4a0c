"""Encode texts as subword token ids using a ``tokenizers`` vocabulary file."""

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from townledger.errors import InputError
from townledger.llm.batches import (
    lengths_to_offsets,
    pack_arrays,
    expand_ranges,
    unpack_arrays,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Per-worker token id cache limits: the number of text pieces and the length of each.
_MAX_CACHED_PIECES = 150_000
_MAX_CACHED_PIECE_BYTES = 48
_PIECE_BATCH_SIZE = 512

# UTF-8 lead bytes of all characters that may count as whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BETWEEN, _BEFORE = 1, 2


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, falling back to the default vocabulary file in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Encoder:
    """A faster way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the space or newline before a word, or past a
    word's last letter. Texts are split at those boundaries, and each distinct piece is encoded
    once. Other tokenizers receive the full texts.
    """

    def __init__(self, path: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._is_plain = _is_plain(self._tokenizer)
        self._cut_rules = _cut_rules(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._is_plain:
            return self._encode_whole(texts.to_pylist())
        pieces, text_offsets = self._cut(texts)
        distinct = pieces.dictionary_encode()
        encoded = self._look_up(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        codes = distinct.indices.to_numpy()
        indices = expand_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ids = np.frombuffer(b"".join(encoded), self.dtype)[indices]
        return ids, lengths_to_offsets(lengths[codes])[text_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into zero-copy pieces; also return the index of each text's first piece."""
        raw, offsets = unpack_arrays(texts, np.uint8)
        rules = self._cut_rules.take(raw[:-1].astype(np.uint16) << 8 | raw[1:])
        rules[offsets[(offsets > 0) & (offsets < len(raw))] - 1] = 0
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[: len(rules)] = rules >= _BEFORE
        is_boundary[1 : len(rules) + 1] |= (rules & _BETWEEN).view(bool)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_arrays(raw, boundaries), np.searchsorted(boundaries, offsets)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _PIECE_BATCH_SIZE):
            indices = cache_misses[start : start + _PIECE_BATCH_SIZE]
            for index, ids in zip(
                indices, self._encode_pieces([pieces[i] for i in indices])
            ):
                encoded[index] = ids
                if (
                    len(self._known) < _MAX_CACHED_PIECES
                    and len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES
                ):
                    self._known[pieces[index]] = ids
        return encoded

    def _encode_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Return the packed token ids of each piece.

        Pieces that cannot merge with preceding text are encoded together, then split by byte length.
        """
        groups = [[]]
        for piece in pieces:
            if len(piece) < 2 or self._cut_rules[piece[0] << 8 | piece[1]] < _BEFORE:
                groups.append([])
            groups[-1].append(piece)
        ids, _ = self._encode_whole([b"".join(group).decode() for group in groups])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets([*map(len, pieces)]),
        )
        return pack_arrays(ids, offsets).to_numpy(zero_copy_only=False)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(result.ids for result in results), self.dtype
        )
        return ids, lengths_to_offsets([*map(len, results)])


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this process's cached encoder. ``path`` must be readable from every executor."""
    return Encoder(path)


def _is_plain(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level, with default splitting and no text changes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
    )


def _cut_rules(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup of byte pairs, flagging safe splits ``_BEFORE`` or ``_BETWEEN`` the bytes."""
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    letters = list(string.ascii_letters.encode())
    word_lead_bytes = np.setdiff1d(
        range(256), _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens]
    )
    rules = np.zeros((256, 256), np.uint8)
    rules[letters, :0x80] = _BETWEEN
    rules[np.ix_(letters, letters)] = 0
    rules[ord(" "), word_lead_bytes] = _BEFORE
    rules[ord("\n"), word_lead_bytes] = _BEFORE | _BETWEEN
    for token in added_tokens:
        rules[list(token[:-1]), list(token[1:])] = 0
    return rules.ravel()


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the decoded byte length of each token id of a byte-level tokenizer."""
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = (
        (
            added_tokens[i].content.encode()
            if i in added_tokens
            else tokenizer.id_to_token(i) or ""
        )
        for i in range(tokenizer.get_vocab_size())
    )
    return np.fromiter(map(len, tokens), np.int64)
