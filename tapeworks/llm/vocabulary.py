"""A byte-level BPE vocabulary with an end-of-word suffix, loaded from a ``tokenizer.json`` file."""

import json
import unicodedata
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tapeworks.llm.arrays import join_bytes, lengths_to_offsets

# Sentinel rank for a pair with no merge rule.
NO_MERGE = np.iinfo(np.int32).max

# The normalization and pre-tokenization steps this encoder implements, in tokenizer.json format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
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
]


class Vocabulary:
    """The tokens and merges of a tokenizer that lowercases text and drops whitespace.

    Memory use depends on the tokenizer file, not the corpus. Unsupported tokenizer configurations
    raise ``ValueError``.

    Attributes:
        tokens: the token strings, indexed by id.
        merged: the token id produced by each merge, indexed by rank.
    """

    def __init__(self, config: Mapping) -> None:
        _validate_tokenizer(config)
        model = config["model"]
        ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | self._special).items()
        }
        self.tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]

        self._inner = np.array([ids[char] for char in _byte_level_alphabet()], np.int32)
        self._final = np.array(
            [ids[char + self._word_end] for char in _byte_level_alphabet()]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64
        )
        keys = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self.merged = merges[:, 2].astype(np.int32)

        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._words = regex.compile(rf"\n|{_WORD_PATTERN}")
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(self._words.pattern), "removed", invert=True
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file. Executors do not need access to it."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def words(self, text: str) -> list[str]:
        """Split a text into special tokens, normalized words and newlines.

        Python and the tokenizers library use different Unicode versions, so lines with characters
        added after Unicode 3.2 fall back to the library's slower normalizer and pre-tokenizer.
        """
        new_chars = {
            char for char in set(text) if unicodedata.ucd_3_2_0.category(char) == "Cn"
        }
        words = []
        for part in self._specials.split(text):
            if part in self._special:
                words.append(part)
                continue
            lines = regex.split(r"(\n)", part) if new_chars else [part]
            for use_fast_path, group in groupby(lines, new_chars.isdisjoint):
                words += (self._old_words if use_fast_path else self._recent_words)(
                    "".join(group)
                )
        return words

    def _old_words(self, text: str) -> list[str]:
        # Match the library's per-character lowercasing, which never produces a final sigma.
        return self._words.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        )

    def _recent_words(self, text: str) -> list[str]:
        splits = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))
        return [word for word, _ in splits]

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and symbol ids before merging: one id per byte or special token."""
        indices = pc.index_in(words, pa.array(list(self._special), pa.string()))
        special_ids = np.array([*self._special.values(), -1])[
            indices.fill_null(-1).to_numpy()
        ]
        masked = pc.if_else(indices.is_valid(), "?", words)
        offsets = lengths_to_offsets(pc.binary_length(masked).to_numpy())
        data = np.frombuffer(join_bytes(masked.view(pa.binary())), np.uint8)
        last_indices = offsets[1:] - 1
        symbols = self._inner[data]
        symbols[last_indices] = np.where(
            special_ids < 0, self._final[data[last_indices]], special_ids
        )
        return offsets, symbols

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank by binary search over the sorted pair keys."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)

    def contents(self) -> list[bytes]:
        """Return the decoded bytes of each token, with a trailing space if it ends a word."""
        byte_decoder = {
            char: byte for byte, char in enumerate(_byte_level_alphabet())
        } | {" ": 0x20}
        return [
            (
                f"{token} ".encode()
                if token in self._special
                else bytes(
                    byte_decoder[char] for char in token.replace(self._word_end, " ")
                )
            )
            for token in self.tokens
        ]


def _byte_level_alphabet() -> list[str]:
    """Return each byte's character: visible bytes map to themselves, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_tokenizer(config: Mapping) -> None:
    model = config["model"]
    model_options = ["dropout", "continuing_subword_prefix", "ignore_merges"]
    token_options = ["single_word", "normalized"]
    if (
        model.get("type") != "BPE"
        or not model.get("end_of_word_suffix")
        or any(model.get(option) for option in model_options)
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError("only lower-casing byte-level BPE with word ends is supported")
