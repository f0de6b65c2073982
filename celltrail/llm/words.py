"""Three tokenizers that convert texts to sequences of 64-bit token hashes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from celltrail.llm.arrays import Ragged, is_run_start, hash_spans


def _build_byte_class_table(separators: str, marks: str = "") -> bytes:
    """Build a translation table mapping `separators` to 0, `marks` to 2 and other bytes to 1."""
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in marks else 1 for b in range(256)
    )


_WHITESPACE_TABLE = _build_byte_class_table(string.whitespace)
_SPLIT_PUNCTUATION_TABLE = _build_byte_class_table(
    string.whitespace, marks=string.punctuation
)
_DROP_PUNCTUATION_TABLE = _build_byte_class_table(
    string.whitespace + string.punctuation
)

#: Matches a character from a script written without spaces, or non-ASCII punctuation.
_STANDALONE_CHAR_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)


def _hash_tokens(texts: pa.Array, byte_class_table: bytes) -> Ragged:
    data, bounds = Ragged.of_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(byte_class_table) + b"\0", np.uint8
    )
    is_boundary = is_run_start(byte_classes)
    is_boundary[bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries] > 0)
    starts = boundaries[token_indices]
    hashes = hash_spans(data, starts, boundaries[token_indices + 1] - starts)
    return Ragged(hashes, np.searchsorted(starts, bounds))


def tokenize_on_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return _hash_tokens(pc.ascii_lower(texts), _WHITESPACE_TABLE)


def tokenize_with_punctuation(texts: pa.Array) -> Ragged:
    """Tokenize case-sensitively, treating each run of ASCII punctuation as a separate token."""
    return _hash_tokens(texts, _SPLIT_PUNCTUATION_TABLE)


def tokenize_normalised(texts: pa.Array) -> Ragged:
    """Lowercase, drop punctuation and tokenize. Scripts without spaces are split per character."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _STANDALONE_CHAR_PATTERN, r" \1 "
    )
    return _hash_tokens(spaced, _DROP_PUNCTUATION_TABLE)
