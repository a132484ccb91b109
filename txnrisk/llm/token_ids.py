"""Text encoding with the `tokenizers` library, caching token ids per word where that cannot change the result."""

import json
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txnrisk.llm.batches import (
    BoundedCache,
    as_bytes,
    to_python_strings,
    iter_text_slices,
)

_REMEMBERED_WORDS = 800_000
_MAX_CACHED_PARTS = 40_000
_MOST_CHUNKS = 256
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Normalizer and pre-tokenizer config shared by lowercased word-level BPE tokenizers. Its tokens never span whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


class TextEncoder:
    """Encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Word-level tokenizers encode each distinct word once, which is about ten times as fast. Other tokenizers
    encode whole texts. Words are cached in an Arrow table, which uses far less memory than Python objects.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = (
            all(config[key] == expected for key, expected in _WORD_LEVEL_CONFIG.items())
            and not config["model"].get("dropout")
            and all(
                regex.fullmatch(r"<\S*", token["content"])
                for token in config["added_tokens"]
            )
        )
        self._words = _WORD_IDS_SCHEMA.empty_table()
        self._parts = BoundedCache(self._encode_part, _MAX_CACHED_PARTS)
        self._split = regex.compile(_WORD_PATTERN).findall
        self._merge = self._tokenizer.model.tokenize
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spellings = [
            pre_tokenize(chr(code_point))[0][0] for code_point in range(256)
        ]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if self._by_word:
            strings = pa.array(texts, pa.large_string())
            return [
                ids
                for batch in iter_text_slices(strings)
                for ids in self._encode_by_word(strings[batch].cast(pa.string()))
            ]
        return [
            np.frombuffer(self._encode_text(text.decode()), np.int32) for text in texts
        ]

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = pa.ListArray.from_arrays(
            word_lists.offsets, self._look_up(words.dictionary).take(words.indices)
        )
        return [
            np.frombuffer(packed_ids, np.int32)
            for packed_ids in as_bytes(pc.binary_join(ids, b""))
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. As in `BoundedCache`, a full cache evicts its newer half."""
        cached = self._words.filter(pc.is_in(self._words["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        encoded = pa.table(
            [
                misses,
                pa.array(
                    map(self._encode_word, to_python_strings(misses)), pa.binary()
                ),
            ],
            schema=_WORD_IDS_SCHEMA,
        )
        self._words = (
            pa.concat_tables([self._words, encoded]) if len(misses) else self._words
        )
        if len(self._words) > _REMEMBERED_WORDS:
            self._words = self._words[: _REMEMBERED_WORDS // 2]
        if self._words["word"].num_chunks > _MOST_CHUNKS:
            self._words = self._words.combine_chunks()
        lookup_table = pa.concat_tables([cached, encoded])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _encode_text(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_word(self, word: str) -> bytes:
        # Printable Latin-1 is already in NFC, and its character classes and casing are stable across Unicode versions.
        if (
            "<" in word
            or not word.isprintable()
            or not (word.isascii() or max(word) <= "\xff")
        ):
            return self._encode_text(word)
        lowercased = word.lower()
        if lowercased.isalpha():
            return self._encode_part(lowercased)
        return b"".join([self._parts[part] for part in self._split(lowercased)])

    def _encode_part(self, part: str) -> bytes:
        byte_level_text = part if part.isascii() else part.translate(self._spellings)
        return array(
            "i", [token.id for token in self._merge(byte_level_text)]
        ).tobytes()
