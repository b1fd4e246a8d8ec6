"""Token ids from a tokenizers file, by a quicker way that gives exactly the library's ids.

A tokenizer that drops white space gives a text the ids of its words, one
after the other.  Words repeat far more often than texts do, so only words
that are not in a bounded cache are encoded.  Whole texts are encoded for
other tokenizers.

Where the tokenizer's own settings are among those listed here, byte pairs are
merged by tiktoken from the file's vocabulary, several times as fast as by the
tokenizers library.  Everything else is left to the library.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from hazardlens.llm.arrays import SPACE, bounds, pieces, take_runs, text_buffer

#: Bytes of text to encode at once; the arrays at work take many times as much in each task.
SLICE_BYTES = 4 << 20
#: Lower-case letters that keep their form under Unicode composition, and the space after them.
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+ ?")
_UPPER = np.isin(np.arange(256), range(65, 91))
_ALPHA = _UPPER | np.isin(np.arange(256), range(97, 123))
#: Visible ASCII characters that are neither letters nor digits.
_MARK = np.isin(np.arange(256), range(33, 127)) & ~_ALPHA & ~np.isin(np.arange(256), range(48, 58))
_APOSTROPHE = 39
#: Settings under which words can be encoded one by one: white space only parts them.
_WORD_NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The split of byte-level tokenizers, as the library builds it in.
_TEXT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONGEST_WORD = 1000


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """Bytes of every token by id, with a zero byte after those that end a word; None if ids don't follow the merges.

    A word followed by a zero byte then merges as the word itself does in the
    tokenizer: its last byte joins the mark before anything else happens.
    """
    model = settings["model"]
    if model["type"] != "BPE" or model["dropout"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
        return None
    added, end = {t["content"] for t in settings["added_tokens"]}, model["end_of_word_suffix"] or ""
    alphabet, ranks = _byte_alphabet(), {}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in added}
    for token, i in vocabulary.items():
        last = bool(end) and token.endswith(end)
        letters = token[:-len(end)] if last else token
        if not alphabet.keys() >= set(letters):
            return None
        ranks[bytes(map(alphabet.__getitem__, letters)) + b"\0" * last] = i
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model["merges"]]
    first = len(vocabulary) - len(merged)
    whole = len(ranks) == len(vocabulary) and all(bytes([b]) in ranks for b in range(256))
    return ranks if whole and merged == list(range(first, len(vocabulary))) else None


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` of the file at ``path`` does."""

    def __init__(self, path: str, cached_words: int = 600_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(self.tokenizer.to_str())
        split, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
        parts, cleaned = split.get("pretokenizers") or [{}], (settings["normalizer"] or {}).get("normalizers")
        self.by_word = (cleaned == _WORD_NORMALIZER and parts[0].get("pattern") == {"Regex": _WORD_PATTERN}
                        and parts[0]["behavior"] == "Removed" and parts[0]["invert"])
        by_text = settings["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] \
            and not split["add_prefix_space"] and not settings["model"].get("end_of_word_suffix")
        exact = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        ranks = merge_ranks(settings) if exact and (self.by_word or by_text) else None
        self.plain = self.by_word and ranks is not None and bool(settings["model"]["end_of_word_suffix"])
        self.merges = None
        if self.plain:
            self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
            self.ending = np.zeros(len(ranks), bool)
            self.ending[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(b"\0")]] = True
        elif by_text and ranks is not None:
            self.merges = tiktoken.Encoding("texts", pat_str=_TEXT_PATTERN, mergeable_ranks=ranks,
                                            special_tokens={t["content"]: t["id"] for t in added})
        self.special = [t["content"].lower().encode() for t in added]
        self.cached_words = cached_words
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.slots = {"": 0}
        self.lengths = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _store(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first = len(self.slots)
        self.slots.update(zip(words, range(first, first + len(words))))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def _encode(self, words: list[str]) -> None:
        """Encode words that are not in the cache."""
        plain = [w for w in words if len(w) <= _LONGEST_WORD and _LETTERS.fullmatch(w)] if self.plain else []
        if plain:
            ids = self.merges.encode_to_numpy("\0".join(plain).replace(" ", "") + "\0")
            self._store(plain, ids, np.diff(np.flatnonzero(self.ending[ids]), prepend=-1))
        others = [w for w in words if w not in self.slots]
        if others:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            self._store(others, np.fromiter(chain.from_iterable(found), np.uint32),
                        np.fromiter(map(len, found), np.int64, len(found)))

    def _slots(self, words: list[str]) -> np.ndarray:
        """The place of each word in the cache, after encoding those it lacks."""
        if len(self.slots) > self.cached_words:
            self._forget()
        self._encode([w for w, slot in zip(words, map(self.slots.get, words)) if slot is None])
        return np.array(list(map(self.slots.__getitem__, words)), np.int64)

    def _cut(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin, each with the white space after it, and the text with capitals lowered where that is the same.

        Between a letter and a mark the tokenizer always parts a word, except
        after an apostrophe or inside the name of a special token.
        """
        space = SPACE[data]
        new = np.empty(len(data) + 1, bool)
        new[1:-1] = ~space[1:] & space[:-1]
        if self.plain:
            lowered = data + (_UPPER[data] * np.uint8(32))
            content = lowered.tobytes()
            if not any(name in content for name in self.special):
                letter, mark = _ALPHA[data], _MARK[data]
                # Two-byte letters from U+00C0 to U+00FF, without the signs for times and divided by.
                letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
                new[1:-1] |= letter[:-1] & mark[1:] | mark[:-1] & (data[:-1] != _APOSTROPHE) & _ALPHA[data[1:]]
                data = lowered
        new[edges] = True
        return data, np.flatnonzero(new)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one entry more than texts); null is empty."""
        if not self.by_word:
            strings = texts.fill_null("").to_pylist()
            if self.merges is None:
                found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            else:
                found = [self.merges.encode_to_numpy(t, allowed_special="all") for t in strings]
            starts = bounds(np.fromiter(map(len, found), np.int64, len(found)))
            return np.concatenate([np.zeros(0, np.uint32), *(np.asarray(x, np.uint32) for x in found)]), starts
        data, edges = text_buffer(texts)
        if not len(data):
            return self.ids[:0], edges
        data, cuts = self._cut(data, edges)
        words = pieces(data, cuts)
        slots = self._slots(words.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(words.indices)]
        return (take_runs(self.ids, bounds(self.lengths)[:-1], self.lengths, slots),
                bounds(self.lengths[slots])[np.searchsorted(cuts, edges)])


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its cache from task to task."""
    return TextEncoder(path)
