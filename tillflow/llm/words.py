"""Batch word tokenization, dictionary-encoded so that each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm.arrays import numbers, lengths_to_offsets, ragged_range, mix64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def expand(
        self, subtokens: np.ndarray, subtoken_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's subtokens; return them with per-text offsets."""
        counts = np.diff(subtoken_offsets)[self.codes]
        expanded = subtokens[ragged_range(subtoken_offsets[self.codes], counts)]
        return expanded, lengths_to_offsets(counts)[self.offsets]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
    return mix64(hashes + np.uint64(seed))


def _split(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = pc.dictionary_encode(tokens.filter(is_nonempty))
    offsets = lengths_to_offsets(numbers(token_lists.value_lengths()))
    offsets -= np.searchsorted(np.flatnonzero(~numbers(is_nonempty)), offsets)
    return TokenizedTexts(encoded.dictionary, numbers(encoded.indices), offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split(pc.ascii_lower(texts))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase, NFKC-normalized runs of Unicode letters, marks and digits."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    terms = _split(pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " "))
    return TokenizedTexts(terms.vocabulary, *words.expand(terms.codes, terms.offsets))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, width):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += hashes[shift : shift + count]
    return ngrams
