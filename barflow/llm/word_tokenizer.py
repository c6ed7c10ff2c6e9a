"""Fast encoding for lowercase, byte-level BPE ``tokenizers`` vocabularies with end-of-word suffixes.

These tokenizers drop whitespace and split letters from trailing punctuation. A text's ids are the
concatenation of its words' ids, so each distinct word is encoded only once. Words of Latin-1
letters need no normalization beyond lowercasing and use vectorized BPE merges. All other words fall
back to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barflow.llm import ragged
from barflow.llm.pair_merging import (
    SHORT_PIECE_LENGTH,
    PairMerger,
    encode_with_fallback,
)
from barflow.llm.vocabulary import TokenCache

_LATIN_LETTERS = [
    chr(codepoint) for codepoint in range(256) if chr(codepoint).isalpha()
]
_LAST_LATIN_BYTE = 0xC3
_PROBE_TEXT = "It's one  Word,\tthen\n\nanother. 12.5 " + " ".join(
    2 * c for c in _LATIN_LETTERS
)

# Exclude the pipe character because it appears inside special tokens.
_IS_PUNCTUATION = bytes(
    chr(byte) in string.punctuation.replace("|", "") for byte in range(256)
)
# Lookup table, indexed by a text's last two bytes, of whether it ends with a Latin-1 letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_LETTER[_LAST_LATIN_BYTE, [c.encode()[1] for c in _LATIN_LETTERS if c >= "À"]] = (
    True
)


class WordTokenizer:
    """Produces the same ids as ``tokenizers`` does on whole texts, without adding special tokens."""

    def __init__(self, tokenizer_file: Path | str) -> None:
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        model = json.loads(tokenizer_json)["model"]
        if not (word_suffix := model.get("end_of_word_suffix")):
            raise ValueError(
                f"The tokens of {tokenizer_file} depend on what surrounds a word."
            )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        vocab = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = PairMerger(
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(merges)
        )
        self._inner_ids, self._final_ids = (
            np.array([vocab.get(symbol + suffix, 0) for symbol in _byte_symbols()])
            for suffix in ("", word_suffix)
        )
        self._cache = TokenCache(self._encode_words)
        probe_ids, _ = self._encode_words(_split_words(pa.array([_PROBE_TEXT]))[0])
        if probe_ids.tolist() != self._ask_library(_PROBE_TEXT.encode()):
            raise ValueError(
                f"{tokenizer_file} prepares its words in another way than expected."
            )

    def encode(self, texts: pa.Array) -> ragged.Ragged:
        """Return the token ids of each text."""
        return self._cache.encode(*_split_words(texts))

    def _encode_words(self, words: pa.Array) -> ragged.Ragged:
        data, bounds = ragged.from_strings(words)
        is_latin = np.maximum.reduceat(data, bounds[:-1]) <= _LAST_LATIN_BYTE
        use_fast_path = (
            is_latin
            & np.asarray(pc.utf8_is_alpha(words))
            & (np.diff(bounds) <= SHORT_PIECE_LENGTH)
        )
        return encode_with_fallback(
            words, use_fast_path, self._merge_plain, self._ask_library
        )

    def _merge_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = ragged.from_strings(pc.utf8_lower(words))
        ids = self._inner_ids[data]
        last_positions = bounds[1:] - 1
        ids[last_positions] = self._final_ids[data[last_positions]]
        return self._merger.merge(ids, bounds)

    def _ask_library(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, and between a letter and the punctuation that follows it."""
    data, bounds = ragged.from_strings(texts)
    split_points = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 2
    )
    split_points = split_points[
        _ENDS_LETTER[data[split_points - 2], data[split_points - 1]]
    ]
    spaced = np.insert(data, split_points, ord(" ")), bounds + np.searchsorted(
        split_points, bounds
    )
    return ragged.words(ragged.to_strings(*spaced))


def _byte_symbols() -> list[str]:
    """Return each byte's BPE symbol: visible bytes map to themselves, the rest to U+0100 and up."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]
