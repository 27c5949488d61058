"""Byte-level BPE tokenization with a pretrained vocabulary."""

from __future__ import annotations

import os
import re
from binascii import a2b_base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from starmart.llm.words import iter_bounded_slices, mix64, lengths_to_offsets

# The pre-tokenization pattern that the vocabulary was trained with.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenizer overflows its stack on a run of a million same-class characters, so texts are encoded in chunks.
# Chunks end at word boundaries, which leaves the tokens unchanged. Only a chunk with no boundary is split at the limit.
_CHUNK_PATTERN = re.compile(r".{1,200000}(?:\Z|(?<=\S)(?=[ \n]))|.{200000}", re.DOTALL)

# Tokens never span a transition from a higher to a lower character class, so texts are split into words there.
_BLANK, _SYMBOL, _ALPHANUMERIC = range(3)
# Contains such a transition, so it cannot occur inside a word.
_WORD_SEPARATOR = "x "
_COUNT_BATCH_BYTES = 1 << 20

# The pattern's lookahead doubles encoding time. It only splits the last character off a whitespace run that is
# followed by more text, so token counting inserts a separator at those positions instead.
_NO_LOOKAHEAD_SPLIT_PATTERN = _SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
_WHITESPACE_RUN_END_PATTERN = r"([\t-\r\x85\p{Z}])([\t-\r\x85\p{Z}][^\t-\r\x85\p{Z}])"
_WHITESPACE_RUN_SEPARATOR = "y "

_SLOT_BITS, _SLOT_BYTES = 20, 16
_SLOT_DTYPE = np.dtype((np.void, _SLOT_BYTES))
# Cache slot padding, indexed by word length. The byte 0xFF never occurs in UTF-8.
_SLOT_PADDING = np.array(
    [bytes(length).ljust(_SLOT_BYTES, b"\xff") for length in range(_SLOT_BYTES + 1)],
    _SLOT_DTYPE,
)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer backed by a rank file with one Base64 token and id per line. The next free id is end-of-text."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a local rank file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_RANK_FILE)
            ).read_bytes()
        )

    def encoder(self) -> Callable[[str | None], np.ndarray]:
        """Return a function that encodes a text as token ids, including end-of-text. Create it once per task."""
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ids(),
            special_tokens={},
        )
        end_of_text = np.array([encoding.n_vocab], np.uint32)

        def encode(text: str | None) -> np.ndarray:
            encoded_chunks = (
                encoding.encode_to_numpy(chunk)
                for chunk in _CHUNK_PATTERN.findall(text or "")
            )
            return np.concatenate([*encoded_chunks, end_of_text]).view(np.int32)

        return encode

    def counter(self) -> Callable[[Sequence[str | None]], np.ndarray]:
        """Return a function that counts tokens per text, matching ``encoder`` exactly. Create it once per task.

        The function keeps a 20 MB cache of per-word token counts and encodes only the cache misses.
        """
        vocab = self._ids()
        end_classes = _build_end_class_table()
        start_classes = _build_start_class_table()
        word_end_id = max(vocab.values()) + 1
        separators = {
            _WORD_SEPARATOR: word_end_id,
            _WHITESPACE_RUN_SEPARATOR: word_end_id + 1,
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_NO_LOOKAHEAD_SPLIT_PATTERN,
            mergeable_ranks=vocab,
            special_tokens=separators,
        )

        def count_word_tokens(words: pa.Array) -> np.ndarray:
            distinct = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
            delimited = pc.replace_substring_regex(
                distinct.dictionary,
                _WHITESPACE_RUN_END_PATTERN,
                rf"\1{_WHITESPACE_RUN_SEPARATOR}\2",
            )
            word_list = pa.ListArray.from_arrays([0, len(delimited)], delimited)
            tokens = encoding.encode_to_numpy(
                pc.binary_join(word_list, _WORD_SEPARATOR)[0].as_py(),
                allowed_special="all",
            )
            tokens = tokens[tokens != separators[_WHITESPACE_RUN_SEPARATOR]]
            counts = (
                np.diff(
                    np.flatnonzero(tokens == word_end_id),
                    prepend=-1,
                    append=len(tokens),
                )
                - 1
            )
            return counts[distinct.indices.to_numpy()]

        cache = _TokenCountCache(count_word_tokens)

        def count_chunk_tokens(chunks: list[bytes]) -> np.ndarray:
            data = b"".join(chunks)
            offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
            boundaries = _find_word_boundaries(
                data, offsets, end_classes, start_classes
            )
            return np.add.reduceat(
                cache.sizes(data, boundaries),
                np.searchsorted(boundaries, offsets[:-1]),
                dtype=np.int32,
            )

        def count_tokens(texts: Sequence[str | None]) -> np.ndarray:
            chunks_by_text = [_CHUNK_PATTERN.findall(text or "") for text in texts]
            chunks = [
                chunk.encode()
                for text_chunks in chunks_by_text
                for chunk in text_chunks
            ]
            counts = np.zeros(len(chunks), np.int64)
            for batch in iter_bounded_slices(
                [len(chunk) for chunk in chunks], _COUNT_BATCH_BYTES
            ):
                counts[batch] = count_chunk_tokens(chunks[batch])
            return (
                np.diff(
                    lengths_to_offsets(counts)[
                        lengths_to_offsets(
                            [len(text_chunks) for text_chunks in chunks_by_text]
                        )
                    ]
                )
                + 1
            )

        return count_tokens

    def _ids(self) -> dict[bytes, int]:
        return {
            a2b_base64(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }


class _TokenCountCache:
    """Direct-mapped cache of token counts for short words. Each slot stores the full word; collisions evict it."""

    def __init__(self, count_word_tokens: Callable[[pa.Array], np.ndarray]):
        self._count_words = count_word_tokens
        self._words = np.repeat(_SLOT_PADDING[:1], 1 << _SLOT_BITS)
        self._sizes = np.zeros(1 << _SLOT_BITS, np.int32)

    def sizes(self, data: bytes, boundaries: np.ndarray) -> np.ndarray:
        """Return the token count of each word delimited by ``boundaries``, tokenizing only the cache misses."""
        lengths = np.diff(boundaries)
        padded = np.ndarray(
            len(data), _SLOT_DTYPE, data + bytes(_SLOT_BYTES), strides=(1,)
        )[boundaries[:-1]]
        halves = padded.view(np.uint64)
        halves |= _SLOT_PADDING.take(lengths, mode="clip").view(np.uint64)
        slots = (mix64(halves[::2] + 3 * halves[1::2]) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        differs = self._words.take(slots).view(np.uint64) != halves
        counts = self._sizes.take(slots)
        misses = np.flatnonzero(differs[::2] | differs[1::2] | (lengths > _SLOT_BYTES))

        words = pa.StringArray.from_buffers(
            len(lengths), pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)
        )
        counts[misses] = self._count_words(words.take(misses))
        cacheable = misses[lengths[misses] <= _SLOT_BYTES]
        write_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._words[write_slots], self._sizes[write_slots] = (
            padded[cacheable[first_idx]],
            counts[cacheable[first_idx]],
        )
        return counts


def _find_word_boundaries(
    data: bytes,
    chunk_offsets: np.ndarray,
    end_classes: np.ndarray,
    start_classes: bytes,
) -> np.ndarray:
    """Return word start offsets in UTF-8 chunks, plus the final end offset. Words include their leading whitespace."""
    prev_two_bytes = np.ndarray(len(data) + 1, "<u2", b"  " + data, strides=(1,))
    is_boundary = end_classes.take(prev_two_bytes) > np.frombuffer(
        (data + b" ").translate(start_classes), np.uint8
    )
    is_boundary[chunk_offsets] = True
    return np.flatnonzero(is_boundary)


def _classify_char(character: str) -> int:
    if character in " \t\n\v\f\r":
        return _BLANK
    return _ALPHANUMERIC if character.isalnum() else _SYMBOL


def _build_start_class_table() -> bytes:
    """Map a character's first byte to its class. Non-ASCII bytes get the highest class, so they never cause a split."""
    return bytes(
        _classify_char(chr(code)) if code < 0x80 else _ALPHANUMERIC
        for code in range(256)
    )


def _build_end_class_table() -> np.ndarray:
    """Map the two bytes that end a character to its class.

    Ambiguous byte pairs get the lowest class, so they never cause a split.
    """
    classes = np.full((256, 256), _BLANK, np.uint8)
    for code in range(0x80):
        classes[code] = _classify_char(chr(code))
    for first, last in (
        letter.encode() for letter in map(chr, range(0x80, 0x800)) if letter.isalpha()
    ):
        classes[last, first] = _ALPHANUMERIC
    return classes.ravel()
