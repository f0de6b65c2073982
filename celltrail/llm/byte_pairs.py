"""Byte-pair encoding by dynamic programming over prefixes.

Any contiguous token sequence from an encoding is also the encoding of its own bytes. The encoding
of a prefix is therefore that of a shorter prefix plus one token: the only suffix token that is
compatible with (does not merge with) the preceding token. A single left-to-right pass thus gives
the last token and the token count of every prefix (van Antwerpen and Neubeck, 2024).
"""

import json
import os
import re
from collections.abc import Callable
from functools import cache, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from celltrail.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

#: Each distinct word is encoded once per slice, so larger slices gain more from deduplication.
SLICE_BYTES = 2**21

_DEFAULT_FILE = "byte_bpe_50k.json"
#: English contraction suffixes that byte-level tokenizers split into separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
#: One example per character class: letter, digit, punctuation, whitespace. A word is a run of
#: characters from one class.
_CHAR_CLASS_EXAMPLES = "a1!\n"
_SPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)
_SMALL_BATCH_WORDS = 32


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

    Only plain byte-level BPE is accepted, for which results match the `tokenizers` library.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    ).read_text("utf-8")
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> "PrefixEncoder":
    """Return the encoder for a tokenizer definition, cached per process."""
    return PrefixEncoder(json.loads(definition))


class _CachedFunction:
    """A fixed-size cache for a function of non-negative integers, with scalar and array lookups."""

    def __init__(self, function: Callable[[int], int], slot_bits: int):
        self.of_one = lru_cache(2**14)(function)
        self._function = function
        self._shift = 64 - slot_bits
        self._keys = np.full(2**slot_bits, -1)
        self._results = np.zeros(2**slot_bits, np.int32)

    def of_many(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
        results = self._results[slots].astype(np.int64)
        if len(misses := np.flatnonzero(self._keys[slots] != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.fromiter(
                map(self._function, new_keys.tolist()), np.int64
            )[inverse]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self._keys[slots[to_cache]], self._results[slots[to_cache]] = (
                keys[to_cache],
                results[to_cache],
            )
        return results


class _MergeTable:
    """The BPE merge table and the dynamic programming recurrence over word prefixes."""

    def __init__(self, model: dict):
        # The vocabulary stores printable bytes as themselves and maps the rest to U+0100 and up.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
        vocab = model["vocab"]
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token: (-1, token, token)
            for piece, token in vocab.items()
            if len(piece) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right = vocab[first], vocab[second]
            if not (
                {left, right} <= self._origins.keys()
                and self._stay_apart(left << 32 | right)
            ):
                raise ValueError(f"merge {rank} cannot have come from training")
            self._ranks[left, right] = rank
            self._origins[vocab[first + second]] = (rank, left, right)
        tokens = {
            piece.translate(byte_decoder).encode("latin-1"): token
            for piece, token in vocab.items()
            if token in self._origins
        }

        def find_longest_suffix_token(text: bytes) -> int:
            return next(
                (tokens[text[i:]] for i in range(len(text)) if text[i:] in tokens), -1
            )

        # An automaton state is the longest suffix of the input so far that is a prefix of a token.
        self._stems = sorted(
            {piece[:end] for piece in tokens for end in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._stems)}
        self._longest = np.array(
            [find_longest_suffix_token(prefix) for prefix in self._stems]
        )
        self._shorter, self._lengths = np.zeros((2, max(vocab.values()) + 1), np.int64)
        for piece, token in tokens.items():
            self._shorter[token], self._lengths[token] = find_longest_suffix_token(
                piece[1:]
            ), len(piece)
        self._step = _CachedFunction(self._next_state, slot_bits=20)
        self._fits = _CachedFunction(self._stay_apart, slot_bits=21)

    def _next_state(self, state_and_byte: int) -> int:
        prefix = self._stems[state_and_byte >> 8] + bytes([state_and_byte & 255])
        while prefix not in self._states:
            prefix = prefix[1:]
        return self._states[prefix]

    def _stay_apart(self, pair: int) -> bool:
        """Return whether encoding two tokens' concatenated bytes gives the same two tokens.

        Undoes their merges in reverse rank order. At no step may the two tokens at the boundary
        have a merge that would have been applied earlier. Rank ties go to the leftmost merge.
        """
        left, right = divmod(pair, 2**32)
        rank_limit = len(self._ranks)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def solve(self, words: Ragged) -> np.ndarray:
        """Compute the last token, backpointer and token count for every prefix of every word.

        A backpointer is the index of the byte before the last token. For a word's first token it
        is -1, which indexes a sentinel column with a count of 0. Words are processed in vectorised
        steps of one byte until only a few long ones remain.
        """
        table = np.zeros((3, len(words.values) + 1), np.int64)
        last_tokens, backpointers, counts = table
        start, end = words.bounds[:-1], words.bounds[1:]
        pos, state = start, np.zeros_like(start)
        while len(pos) > _SMALL_BATCH_WORDS:
            state = self._step.of_many(state << 8 | words.values[pos])
            token, pending = self._longest[state], np.arange(len(pos))
            while len(pending):
                prev_pos = pos[pending] - self._lengths[token[pending]]
                pending, prev_pos = (
                    column[prev_pos >= start[pending]] for column in (pending, prev_pos)
                )
                pending = pending[
                    self._fits.of_many(last_tokens[prev_pos] << 32 | token[pending])
                    == 0
                ]
                token[pending] = self._shorter[token[pending]]
            prev_pos = pos - self._lengths[token]
            prev_pos[prev_pos < start] = -1
            last_tokens[pos], backpointers[pos], counts[pos] = (
                token,
                prev_pos,
                counts[prev_pos] + 1,
            )
            active = pos + 1 < end
            start, end, pos, state = (
                start[active],
                end[active],
                pos[active] + 1,
                state[active],
            )
        for word in zip(start.tolist(), pos.tolist(), end.tolist(), state.tolist()):
            self._finish(words.values, table, *word)
        backpointers[-1] = -1
        return table

    def _finish(
        self, data, table, start: int, resume_pos: int, end: int, state: int
    ) -> None:
        arrays = (data, *table, self._longest, self._shorter, self._lengths)
        data, last_tokens, backpointers, counts, longest, shorter, lengths = map(
            memoryview, arrays
        )
        for pos in range(resume_pos, end):
            state = self._step.of_one(state << 8 | data[pos])
            token = longest[state]
            while (prev_pos := pos - lengths[token]) >= start:
                if self._fits.of_one(last_tokens[prev_pos] << 32 | token):
                    break
                token = shorter[token]
            else:
                prev_pos = -1
            last_tokens[pos], backpointers[pos], counts[pos] = (
                token,
                prev_pos,
                counts[prev_pos] + 1,
            )


@cache
def _char_class_cache() -> np.ndarray:
    return np.zeros(0x110000, np.uint8)


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Return each character's 1-based class, using `tokenizers` so its Unicode version applies."""
    class_cache = _char_class_cache()
    if (char_classes := class_cache[code_points]).all():
        return char_classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.unique(code_points[char_classes == 0]).tolist():
        class_cache[code] = 1 + [
            len(pre_tokenize(example + chr(code))) for example in _CHAR_CLASS_EXAMPLES
        ].index(1)
    return class_cache[code_points]


class _PreTokenizedTexts(NamedTuple):
    """Texts split into words, whose boundaries tokens never cross. Offsets are in code points."""

    joined: str
    #: The start offset of each word, followed by the end offset of the last word.
    starts: np.ndarray
    #: The index of each text's first word, followed by the total word count.
    text_bounds: np.ndarray
    #: Maps the word index of each special token to its token id.
    special_ids: dict[int, int]
    #: End offsets of the prefixes that pre-tokenize differently from the full text.
    odd_ends: np.ndarray


class PrefixEncoder:
    """Batch encoder for token ids and prefix token counts. Special strings are single tokens."""

    def __init__(self, spec: dict):
        self._merges = _MergeTable(spec["model"])
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def ids(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        words = self._cut(texts)
        (last_tokens, backpointers, counts), starts, ends = self._solve(texts, words)
        # Mark token ends by following backpointers from each word's end, using pointer doubling.
        is_token_end = np.zeros(len(last_tokens), bool)
        is_token_end[ends - 1] = True
        for _ in range(int(counts.max()).bit_length()):
            is_token_end[backpointers[is_token_end]] = True
            backpointers = backpointers[backpointers]
        n_tokens = counts[ends - 1]
        ids = last_tokens[is_token_end].astype("<u4")[
            concat_ranges(lengths_to_offsets(is_token_end)[starts], n_tokens)
        ]
        return Ragged(ids, lengths_to_offsets(n_tokens)[words.text_bounds])

    def prefix_counts(self, texts: pa.Array) -> Ragged:
        """Return the token counts of the first 1, 2, 3 ... code points of each text."""
        words = self._cut(texts)
        (_, _, counts), starts, ends = self._solve(texts, words)
        first_word = np.repeat(words.text_bounds[:-1], np.diff(words.text_bounds))
        token_offsets = lengths_to_offsets(counts[ends - 1])
        tokens_before = (token_offsets[:-1] - token_offsets[first_word]).astype(
            np.int32
        )
        counts_by_byte = counts.astype(np.int32)[concat_ranges(starts, ends - starts)]
        counts_by_byte += np.repeat(tokens_before, ends - starts)
        counts_by_char = counts_by_byte[np.roll(_char_start_mask(texts), -1)]

        # Re-encode prefixes that pre-tokenize differently. At most their last two words differ.
        last_word = np.searchsorted(words.starts, words.odd_ends) - 1
        first_tail_word = np.maximum(last_word - 1, first_word[last_word])
        tails = [
            words.joined[a:b]
            for a, b in zip(words.starts[first_tail_word], words.odd_ends)
        ]
        counts_by_char[words.odd_ends - 1] = (
            tokens_before[first_tail_word] + self.ids(pa.array(tails, "string")).lengths
        )
        return Ragged(counts_by_char, words.starts[words.text_bounds])

    def _cut(self, texts: pa.Array) -> _PreTokenizedTexts:
        strings = texts.to_pylist()
        joined = "".join(strings)
        offsets = lengths_to_offsets([len(text) for text in strings])
        special_tokens = {
            offset + match.start(): match[0]
            for offset, text in zip(offsets.tolist(), strings)
            for match in self._special.finditer(text)
        }
        is_hard_boundary = np.zeros(len(joined) + 1, bool)
        is_hard_boundary[
            [
                *offsets,
                *special_tokens,
                *(pos + len(token) for pos, token in special_tokens.items()),
            ]
        ] = True

        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = np.append(_classify_chars(code_points), np.uint8(0))
        is_start = is_hard_boundary | is_run_start(char_classes)
        # Split off the last whitespace character before a word. A space is attached to the word.
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE_CLASS) & is_start[1:] & ~is_hard_boundary[1:]
        )
        unstable_ends = [last_space[~is_start[last_space]] + 1]
        is_start[last_space] = True
        is_start[last_space[code_points[last_space] == ord(" ")] + 1] = False
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_start[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
                unstable_ends.append(np.arange(start + 2, end))
        for start, token in special_tokens.items():
            is_start[start + 1 : start + len(token)] = False
            unstable_ends.append(np.arange(start + 1, start + len(token)))

        starts = np.flatnonzero(is_start)
        special_words = np.searchsorted(starts, list(special_tokens)).tolist()
        special_ids = dict(
            zip(special_words, map(self._special_ids.get, special_tokens.values()))
        )
        text_bounds = np.searchsorted(starts, offsets)
        return _PreTokenizedTexts(
            joined, starts, text_bounds, special_ids, np.concatenate(unstable_ends)
        )

    def _solve(
        self, texts: pa.Array, words: _PreTokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix table of the distinct words, and each word's start and end in it."""
        data = Ragged.of_bytes(texts).values
        byte_starts = np.flatnonzero(np.append(_char_start_mask(texts), True))[
            words.starts
        ]
        encoded = Ragged(data, byte_starts).to_binary().dictionary_encode()
        distinct_words = Ragged.of_bytes(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        table = self._merges.solve(distinct_words)
        starts = distinct_words.bounds[indices]
        ends = distinct_words.bounds[indices + 1]
        for word, token in words.special_ids.items():
            table[:, ends[word] - 1] = token, -1, 1
        return table, starts, ends


def _char_start_mask(texts: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(texts).values & 0xC0 != 0x80
