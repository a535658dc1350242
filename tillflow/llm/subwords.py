"""Subword tokenization using a public byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillflow.llm.arrays import lengths_to_offsets, unpack_bytes
from tillflow.llm.words import split_words

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Match a word and its leading space. BPE merging is quadratic, so very long words are chunked.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,48}"


class SubwordTokenizer:
    """BPE tokenizer loaded from a tiktoken rank file.

    The vocabulary is serialized with each task, so executors do not need the file.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.size = max(ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.size)
        self._bytes = np.zeros(self.size, np.int64)
        self._bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, encoding each distinct word once.

        Texts are split into words, which are ASCII-lowercased and prefixed with a single space.
        """
        words = split_words(texts)
        word_bytes, word_offsets = unpack_bytes(
            pc.binary_join_element_wise("", words.vocabulary, " ")
        )
        ids = self._encoding.encode_to_numpy(
            str(word_bytes, "utf-8"), disallowed_special=()
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._bytes[ids]), word_offsets
        )
        return words.expand(ids.astype(self.id_type), token_offsets)
