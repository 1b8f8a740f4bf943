"""Load a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

from wattsite.errors import InvalidOptionsError

# The split pattern built into the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _build_byte_alphabet() -> str:
    """Build the byte-to-character mapping used in token strings. Printable bytes map to themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    fallback_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    )


_BYTE_ALPHABET = _build_byte_alphabet()
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class MergeTable:
    """BPE merges, sorted by ``left << 32 | right`` for binary search, and the token ids of single bytes."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray


class WordSplitter:
    """Normalizes and pre-tokenizes text into words. BPE merges apply only within a word."""

    def __init__(self, spec: dict) -> None:
        self._steps = [
            _build_normalizer(step)
            for step in _unwrap_sequence(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_pre_tokenizer_pattern(
                _unwrap_sequence(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        self._library = Tokenizer.from_str(
            json.dumps(spec | {"model": spec["model"] | {"vocab": {}, "merges": []}})
        )

    def __call__(self, text: str) -> list[bytes]:
        if (
            not text.isascii()
            and max(text) > "ſ"
            and "Cn" in map(unicodedata.ucd_3_2_0.category, text)
        ):
            return self._by_library(text)
        for step in self._steps:
            text = step(text)
        return [word.encode() for word in self._word.findall(text)]

    def _by_library(self, text: str) -> list[bytes]:
        """Fall back to the ``tokenizers`` library, because Unicode versions classify recent characters differently."""
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            _token_to_bytes(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


@dataclass(frozen=True)
class BpeTokenizer:
    """The state that tasks need to encode and decode. It is about the size of the tokenizer file."""

    split: WordSplitter
    merges: MergeTable
    special_ids: dict[str, int]
    decoded_tokens: list[bytes]
    separator: bytes


def load_tokenizer(path: str) -> BpeTokenizer:
    """Load a tokenizer from a local file. Raises ``InvalidOptionsError`` for unsupported options that affect token ids."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = spec["decoder"] and spec["decoder"]["type"]
    if (
        model["type"] != "BPE"
        or decoder not in (None, "ByteLevel")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or any(" " in token["content"] for token in added_tokens)
    ):
        raise InvalidOptionsError(f"{path} is not a plain byte-level BPE tokenizer.")

    special_ids = {token["content"]: token["id"] for token in added_tokens}
    # Without a decoder, decoding returns the raw token strings separated by spaces.
    decode = _token_to_bytes if decoder else str.encode
    id_to_bytes = {
        token_id: decode(token) for token, token_id in model["vocab"].items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    tokens = [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]
    return BpeTokenizer(
        WordSplitter(spec),
        _build_merge_table(model),
        special_ids,
        tokens,
        b"" if decoder else b" ",
    )


def _build_merge_table(model: dict) -> MergeTable:
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    left, right, merged = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
    ).T
    ranks = np.arange(len(pairs))

    # Merging all occurrences of a pair in a word at once is only correct if no merge depends on a later one.
    rank_by_token_id = np.full(max(vocab.values()) + 1, -1)
    rank_by_token_id[merged] = ranks
    if np.any(np.maximum(rank_by_token_id[left], rank_by_token_id[right]) >= ranks):
        raise InvalidOptionsError(
            "The tokenizer's merges are not in the order in which they were learned."
        )

    order = np.argsort(left << 32 | right)
    return MergeTable(
        pair_keys=(left << 32 | right)[order],
        pair_ranks=order.astype(np.int32),
        merged_ids=merged.astype(np.int32),
        byte_ids=np.array([vocab[char] for char in _BYTE_ALPHABET], np.int32),
        final_byte_ids=np.array(
            [vocab[char + suffix] for char in _BYTE_ALPHABET], np.int32
        ),
    )


def _unwrap_sequence(step: dict | None, steps_key: str) -> list[dict]:
    return step.get(steps_key, [step]) if step else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match per-character lowercasing: a capital sigma must not become a final sigma at the end of a word.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s+").sub, " ")
    raise InvalidOptionsError(f"The normalizer {step} is not supported.")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise InvalidOptionsError(f"The pre-tokenizer {steps} is not supported.")
