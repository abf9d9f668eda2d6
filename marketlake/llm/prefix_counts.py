"""Compute exact byte-level BPE token counts for every prefix of a text in a single pass.

Dropping the last token of an encoding leaves the encoding of the shorter prefix, so only the last token of each
prefix is needed: ``count[end] = count[end - len(last[end])] + 1``. That token is found by starting from the final
byte and repeatedly merging with tokens to its left while the merge order allows.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.vocabulary import MemoCache, byte_alphabet

# Character classes used by the ByteLevel pre-tokenizer, with a sample character for each.
_LETTER, _DIGIT, _SIGN, _BLANK = 1, 2, 3, 4
_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!", _BLANK: "\n"}
# English contractions that the pre-tokenizer emits as separate pre-tokens.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# A token pair is packed into one integer as left * _PAIR + right.
_PAIR = 1 << 24


class PrefixCounter:
    """Prefix token counter that matches the ``tokenizers`` library, built from a plain byte-level BPE's JSON.

    Internal token ids follow merge order: the 256 bytes first, then one id per merge.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocab = {char: byte for byte, char in enumerate(byte_alphabet())}
        self._lengths = [1] * 256
        self._right_parts = [None] * 256
        self._merged = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in vocab:
                raise ValueError(
                    "prefix counts need a vocabulary in which each token has one merge"
                )
            vocab[left + right] = self._merged[vocab[left] * _PAIR + vocab[right]] = (
                len(self._lengths)
            )
            self._lengths.append(len(left + right))
            self._right_parts.append(vocab[right])

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._absorbed, self._steps = MemoCache(self._absorb), MemoCache(
            self._count_steps
        )

    def tables(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield one array per text, where entry n is the token count of the first n characters."""
        # A special token is encoded as ordinary text until its last character, when it becomes a single token.
        segments = [
            list(zip(parts[::2], [*parts[1::2], ""]))
            for parts in map(self._specials.split, texts)
        ]
        plain_tables = self._plain_tables(
            [text + special[:-1] for pairs in segments for text, special in pairs]
        )
        for pairs in segments:
            tables, token_offset = [], 0
            for text, _ in pairs:
                tables.append(next(plain_tables) + token_offset)
                token_offset = tables[-1][len(text)] + 1
            yield np.concatenate(tables)

    def _plain_tables(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Compute prefix counts for texts without special tokens, processing each distinct pre-token once."""
        joined = "".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        starts, space_splits, contraction_starts = self._split(joined, offsets)
        data = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        deltas = pa.array(
            map(self._steps.__getitem__, pretokens.dictionary.to_pylist()),
            pa.large_binary(),
        )
        counts = np.zeros(len(data) + 1, np.int32)
        if data:
            np.cumsum(
                np.frombuffer(
                    deltas.take(pretokens.indices).buffers()[2], np.int16, len(data)
                ),
                out=counts[1:],
            )
        counts = counts[byte_offsets]

        # A prefix is pre-tokenized differently from the full text in two cases: trailing whitespace stays in one
        # pre-token, and the first two characters of a three-character contraction split into apostrophe and letter.
        for start, last in zip(
            starts[np.searchsorted(starts, space_splits) - 1].tolist(),
            space_splits.tolist(),
        ):
            counts[last + 1] = counts[start] + sum(
                array("h", self._steps[joined[start : last + 1].encode()])
            )
        counts[contraction_starts + 2] = counts[contraction_starts] + 2
        return (
            counts[start : end + 1] - counts[start]
            for start, end in zip(offsets, offsets[1:])
        )

    def _split(
        self, joined: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return offsets of pre-tokens, splits before a whitespace run's last character, and long contractions."""
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds_of(code_points)
        is_end = np.zeros(len(code_points) + 1, bool)
        is_end[offsets] = True
        is_start = is_end.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes == _BLANK) & is_start[1:] & ~is_end[1:]
        )
        space_splits = last_spaces[~is_start[last_spaces]]
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        long_contractions = []
        for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
            if is_start[start] and not is_end[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
                if end - start == 3:
                    long_contractions.append(start)
        return np.flatnonzero(is_start), space_splits, np.array(long_contractions, int)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points. Cache misses use the pre-tokenizer, whose Unicode tables may differ from Python's."""
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[char_classes == 0]).tolist():
            self._kinds[code] = next(
                kind
                for kind, sample in _EXAMPLES.items()
                if len(split(sample + chr(code))) == 1
            )
        return self._kinds[code_points]

    def _count_steps(self, pretoken: bytes) -> bytes:
        """Return the token count delta for each byte of the pre-token, packed as 16-bit integers."""
        merge_cache = self._absorbed
        lengths = self._lengths
        last_tokens, counts, deltas = [0], [0], array("h")
        for end, token in enumerate(pretoken, 1):
            start = end - 1
            while start and (merged := merge_cache[last_tokens[start] + token]):
                token, start = merged, end - lengths[merged]
            last_tokens.append(token * _PAIR)
            deltas.append(counts[start] + 1 - counts[-1])
            counts.append(counts[start] + 1)
        return deltas.tobytes()

    def _absorb(self, pair: int) -> int:
        """Return the token that the pair's right token merges into, or 0 if no merge applies.

        It can merge with the left token or any node along that token's chain of right children, provided the merge
        ranks before the one that consumes the node. The deepest eligible node merges first.
        """
        left, right = divmod(pair, _PAIR)
        result, parent_rank = 0, math.inf
        while left is not None:
            if (
                merged := self._merged.get(left * _PAIR + right, math.inf)
            ) < parent_rank:
                result = merged
            left, parent_rank = self._right_parts[left], left
        return result


def _check_supported(config: dict) -> None:
    model = config["model"]
    pretok = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported))
    )
    is_byte_level = (
        pretok.get("type") == "ByteLevel"
        and pretok["use_regex"]
        and not pretok["add_prefix_space"]
    )
    has_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if has_flags or not (is_plain_bpe and is_byte_level):
        raise ValueError(
            "prefix counts need a plain byte-level BPE without a normalizer"
        )
