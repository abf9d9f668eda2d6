"""Encode full texts to token ids with the ``tokenizers`` library, packed as little-endian 32-bit integers."""

from __future__ import annotations

import json
import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from marketlake.llm.vocabulary import MemoCache, byte_alphabet

ID_BYTES = 4

# Tokenizer pipeline supported by the fast path: lowercase, extract regex matches, then byte-encode each match.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Visible Latin-1 characters. They are already NFC-normalized, with the same category and case in all Unicode versions.
_LATIN = {*map(chr, range(0x21, 0x7F)), *map(chr, range(0xC0, 0x100))}


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIds:
    """Encodes batches of texts without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's ids are independent of context, so each distinct word is encoded
    once. Latin words also bypass the library's offset tracking, which is more expensive than the BPE merges.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        drops_whitespace = self._encode("a \t\n\x0b\x0c\r. b") == b"".join(
            map(self._encode, "a.b")
        )
        self._pattern = _word_pattern(config) if drops_whitespace else None

        safe_chars = _LATIN - {
            case(tok["content"][0])
            for tok in config["added_tokens"]
            for case in (str, str.upper)
        }
        self._is_latin = re.compile(
            f"[{re.escape(''.join(sorted(safe_chars)))}]*"
        ).fullmatch
        self._merge = self._tokenizer.model.tokenize
        self._alphabet = byte_alphabet()
        self._words, self._parts = MemoCache(self._encode_word), MemoCache(
            self._encode_part
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._pattern:
            return [self._encode(text) for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.array(
            list(map(self._words.__getitem__, words.dictionary.to_numpy(False))),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _encode(self, text: str) -> bytes:
        return as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        if not self._is_latin(word):
            return self._encode(word)
        return b"".join(
            map(self._parts.__getitem__, self._pattern.findall(word.lower()))
        )

    def _encode_part(self, pretoken: str) -> bytes:
        byte_chars = (
            pretoken
            if pretoken.isascii()
            else pretoken.encode().decode("latin-1").translate(self._alphabet)
        )
        return as_bytes([token.id for token in self._merge(byte_chars)])


def _word_pattern(config: dict) -> regex.Pattern | None:
    """Return the pre-tokenization regex, or None unless the tokenizer uses exactly the fast-path pipeline above."""
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (config["normalizer"] or {}).get("normalizers") != _WORD_NORMALIZERS or len(
        steps
    ) != len(_WORD_SPLITTERS):
        return None
    is_supported = all(
        expected.items() <= step.items()
        for expected, step in zip(_WORD_SPLITTERS, steps)
    )
    return (
        regex.compile(steps[0]["pattern"]["Regex"])
        if is_supported and "Regex" in steps[0]["pattern"]
        else None
    )
