"""Fast byte-level BPE ids for a batch of texts, from a public ranks file."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The split pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The string that the vocabulary has as one token beside its ranks.
ADDED_TOKENS = {"<|endoftext|>": 50256}
ADDED_PATTERN = "|".join(map(re.escape, ADDED_TOKENS))
# White space by Unicode, as the split pattern has it.
BLANK_START = r"^([\s\pZ\x0B\x1C-\x1F\x{85}]|$)"


class BatchTokenizer:
    """Encodes texts as the sum of their space-separated words.

    A space followed by a non-space always starts a new unit of the split
    pattern, so words can be tokenised apart from each other.  Words repeat a
    lot: each distinct one of a batch is merged once, all in a single call, and
    the texts are put together by array lookups.  A text with more white space
    next to a space, or with an added token, is encoded in one go.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._token_bytes[rank] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text ends; a null text is an empty one."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        code, distinct = words.indices.to_numpy(), words.dictionary
        blank = pc.match_substring_regex(distinct, BLANK_START).to_numpy(zero_copy_only=False)
        plain = distinct.filter(pa.array(~blank))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(plain)], pa.int32()), plain), " ")[0].as_py()
        ids = np.array(self._encoding.encode_ordinary(" " + joined if len(plain) else ""), np.uint32)
        # Where a word's ids end follows from the lengths in bytes.
        word_bytes = np.where(blank, 0, pc.binary_length(distinct).to_numpy() + 1)
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum(word_bytes), side="right")
        ends[-1] = len(ids) if word_bytes.sum() else 0
        starts = np.concatenate([[0], ends[:-1]])

        bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        first = bounds[:-1]
        odd = blank[code]
        odd[first] = False
        whole = np.add.reduceat(odd, first, dtype=np.int64) > 0
        whole |= pc.match_substring_regex(texts, ADDED_PATTERN).to_numpy(zero_copy_only=False)
        heads = pc.list_element(lists, 0)
        alone = [self._encoding.encode(text, allowed_special="all") if by_itself else self._encoding.encode_ordinary(head) for text, head, by_itself in
                 zip(_where(texts, whole), heads.to_pylist(), whole)]
        own = np.fromiter(map(len, alone), np.int64, len(alone))
        start, size = starts[code], (ends - starts)[code]
        start[first] = len(ids) + np.cumsum(own) - own
        size[np.repeat(whole, np.diff(bounds))] = 0
        size[first] = own
        store = np.concatenate([ids, np.fromiter((i for x in alone for i in x), np.uint32, own.sum())])
        end = np.cumsum(size)
        return store[np.repeat(start - end + size, size) + np.arange(end[-1])], end[bounds[1:] - 1]


def _where(texts: pa.Array, wanted: np.ndarray) -> list[str | None]:
    """The wanted texts as Python strings, None elsewhere."""
    return pc.if_else(pa.array(wanted), texts, pa.scalar(None, texts.type)).to_pylist()


class TextCodec:
    """Ids of single texts, and texts from ids."""

    def __init__(self, ranks_path: str):
        self._encoding = BatchTokenizer(ranks_path)._encoding

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode_bytes(ids).decode()
