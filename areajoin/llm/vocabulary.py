"""Encode and decode Arrow arrays with a byte-level BPE vocabulary in the ``tokenizers`` library's JSON format.

This module implements merging, decoding and pre-tokenization of Latin-1 text. Spans with other characters are
delegated to the library's normalizer and pre-tokenizer, because their ids depend on its Unicode version.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from areajoin.llm.backtracking import BacktrackingEncoder
from areajoin.llm.batches import lengths_to_offsets
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

# Byte-level vocabularies map printable bytes to themselves, and other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_BYTE_TO_SYMBOL = "".join(sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get))
# Code point offset that distinguishes an end-of-word symbol from the same byte inside a word.
_WORD_END_SHIFT = 0x200
# Unicode whitespace. A word never extends from a non-whitespace character into the following whitespace.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_NON_LATIN_1 = re.compile(r"[^\x00-\xff]")
# Latin-1 versions of the two supported pre-tokenization patterns: one drops whitespace, the other keeps it.
_LETTER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_NUMBER = "0-9\xb2\xb3\xb9\xbc-\xbe"
_CLITIC = "'s|'t|'re|'ve|'m|'ll|'d"
_MARKS = f"[^{_SPACE}{_LETTER}{_NUMBER}]+"
_BARE_WORD = re.compile(f"[{_LETTER}]+|[{_NUMBER}]|{_CLITIC}|{_MARKS}")
_SPACED_WORD = re.compile(
    f" ?[{_LETTER}]+| ?[{_NUMBER}]+|{_CLITIC}| ?{_MARKS}|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_BARE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _CLITIC + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE = {"type": "Lowercase"}
_COMPOSE = {"type": "NFC"}
# Limits the cache to about 100 MB per worker.
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 690_000, 40


class _BoundedCache(dict):
    """Cache of a function's results for short strings, cleared whenever it is full."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        result = self.compute(text)
        if len(text) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[text] = result
        return result


class Vocabulary:
    def __init__(self, definition: str):
        config = json.loads(definition)
        check_supported(config)
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        empty_vocab_config = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._lowercases = _LOWERCASE in _component_steps(config["normalizer"])
        self._word = (
            _BARE_WORD
            if _BARE_SPLIT in _component_steps(config["pre_tokenizer"])
            else _SPACED_WORD
        )

        token_to_id = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(self._symbols(left), self._symbols(right)) for left, right in pairs]
        encoder = BacktrackingEncoder(
            (token for token in token_to_id if len(token) == 1), merges
        )
        self._ids = array("i", [token_to_id[token] for token in encoder.tokens])
        # Avoid a reference cycle between cache and vocabulary, which would keep both alive into a worker's next job.
        self._known_words = _BoundedCache(
            partial(_encode_word, encoder, self._ids, bool(self._suffix))
        )

        # Decoding table: the bytes of all tokens in one buffer, with offsets indexed by token id.
        self._joins_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelling(token)
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._table = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [b"".join(self._encode_text(text)) for text in texts.to_pylist()]
        offsets = lengths_to_offsets(
            [len(ids) // self._ids.itemsize for ids in encoded]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ids to text, skipping unknown ids. If no decoder is configured, join tokens with spaces."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._table)))
        token_bytes = self._table.take(pc.if_else(in_range, ids, None))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = pa.scalar(b"" if self._joins_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_text(self, text: str) -> Iterator[bytes]:
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                yield array("i", [self._added[part]]).tobytes()
            else:
                yield b"".join(map(self._known_words.__getitem__, self._words(part)))

    def _words(self, text: str) -> Iterable[str]:
        if not _NON_LATIN_1.search(text):
            return self._word.findall(text.lower() if self._lowercases else text)
        if len(chunks := _CHUNK.findall(text)) > 1:
            return chain.from_iterable(map(self._words, chunks))
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            bytes(map(_SYMBOL_TO_BYTE.get, word)).decode()
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _symbols(self, token: str) -> str:
        """Return the token with exactly one character per symbol."""
        stem = token.removesuffix(self._suffix)
        return _mark_word_end(stem) if stem and stem != token else token

    def _spelling(self, token: str) -> bytes:
        is_byte_level = self._joins_bytes and all(
            symbol in _SYMBOL_TO_BYTE for symbol in token
        )
        return (
            bytes(map(_SYMBOL_TO_BYTE.__getitem__, token))
            if is_byte_level
            else token.encode()
        )


def check_supported(config: dict) -> None:
    """Raise ``ValueError`` for options that would produce different ids from the ``tokenizers`` library."""
    model = config["model"]
    if model["type"] != "BPE":
        raise ValueError("Not supported: a model other than BPE")
    *splits, last_step = _component_steps(config["pre_tokenizer"]) or [{}]
    normalizers = [_LOWERCASE, _COMPOSE, *([_COLLAPSE_SPACE] if splits else [])]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    match_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    checks = {
        "model options": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "alphabet": all(
            symbol + suffix in model["vocab"]
            for symbol in _SYMBOL_TO_BYTE
            for suffix in suffixes
        ),
        "normalizer": all(
            step in normalizers for step in _component_steps(config["normalizer"])
        ),
        "pre_tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"],
        "split pattern": splits
        == ([] if last_step.get("use_regex", True) else [_BARE_SPLIT]),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        ),
    }
    if unsupported := [name for name, passed in checks.items() if not passed]:
        raise ValueError(f"Not supported: the vocabulary's {', '.join(unsupported)}")


def _component_steps(component: dict | None) -> list[dict]:
    """Return a normalizer or pre-tokenizer config as a list of steps."""
    return (
        []
        if component is None
        else component.get("normalizers", component.get("pretokenizers", [component]))
    )


def _encode_word(
    encoder: BacktrackingEncoder, ids: array, marks_end: bool, word: str
) -> bytes:
    symbols = word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)
    token_ranks = encoder.encode(_mark_word_end(symbols) if marks_end else symbols)
    return array("i", map(ids.__getitem__, token_ranks)).tobytes()


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)
