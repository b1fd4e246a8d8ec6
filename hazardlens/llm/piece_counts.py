"""Token counts of greedy longest-match word pieces, in one pass over each word.

The vocabulary is a trie.  Each node knows how many pieces are complete when
no letter fits below it, and where in the trie the unfinished rest of the word
continues.  Reading a word is then linear in its length, never goes back and
never builds a piece.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazardlens.llm.arrays import split_words
from hazardlens.llm.text_features import from_texts


#: Stands before each word in a marked vocabulary.
MARK = "▁"


class MarkedVocabulary(NamedTuple):
    """Pieces of words written with a leading ``▁``, which can be a piece of its own.

    With ``by_bytes``, a letter that no piece holds counts one piece for each of its UTF-8 bytes.
    """
    pieces: tuple[str, ...]
    by_bytes: bool


class PieceCounter:
    """Counts word pieces; unless the vocabulary is marked, pieces inside a word are listed with a leading ``##``."""

    def __init__(self, vocabulary: tuple[str, ...] | MarkedVocabulary):
        # Node 0 starts a word, node 1 continues one.
        self.below: list[dict[str, int]] = [{}, {}]
        #: Nodes where a piece ends, and how many pieces it counts.
        whole = {1: 1}
        marked = isinstance(vocabulary, MarkedVocabulary)
        self.by_bytes = marked and vocabulary.by_bytes
        if marked:
            self.below[1][MARK] = 0  # a word starts where its mark has been read
        for piece in vocabulary.pieces if marked else vocabulary:
            inside = marked or piece.startswith("##") and len(piece) > 2
            node, letters = int(inside), piece[2:] if inside and not marked else piece
            for letter in letters:
                if letter not in self.below[node]:
                    self.below[node][letter] = len(self.below)
                    self.below.append({})
                node = self.below[node][letter]
            if letters:
                whole[node] = 1
        if self.by_bytes:
            for letter in {MARK, *"".join(vocabulary.pieces)}:
                if letter not in self.below[1]:
                    self.below[1][letter] = len(self.below)
                    self.below.append({})
                whole.setdefault(self.below[1][letter], len(letter.encode()))
        #: Where to go on when no letter fits (-1: nowhere), and how many pieces that completes.
        self.rest, self.done = [-1] * len(self.below), [0] * len(self.below)
        level = [1] if marked else [0, 1]
        while level:
            following = []
            for node in level:
                for letter, child in self.below[node].items():
                    following.append(child)
                    if child in whole:
                        self.rest[child], self.done[child] = 1, whole[child]
                        continue
                    at, done = self.rest[node], self.done[node]
                    while at >= 0 and letter not in self.below[at]:
                        done += self.done[at]
                        at = self.rest[at]
                    if at >= 0:
                        self.rest[child], self.done[child] = self.below[at][letter], done
            level = following

    def count(self, word: str) -> int:
        """The number of pieces of ``word``, or 0 if they cannot spell it."""
        below, rest, done = self.below, self.rest, self.done
        node, pieces = 0, 0
        for letter in word:
            while letter not in below[node]:
                if rest[node] < 0:
                    if not self.by_bytes:
                        return 0
                    pieces += len(letter.encode())
                    break
                pieces += done[node]
                node = rest[node]
            else:
                node = below[node][letter]
        while node != 1:
            if rest[node] < 0:
                return 0
            pieces += done[node]
            node = rest[node]
        return pieces


@lru_cache(maxsize=2)
def counter(vocabulary: tuple[str, ...] | MarkedVocabulary) -> PieceCounter:
    """The counter of this Python worker, which is built once for many tasks."""
    return PieceCounter(vocabulary)


def count_pieces(docs: DataFrame, vocabulary: tuple[str, ...] | MarkedVocabulary, keep: list[str]) -> DataFrame:
    """Words, tokens and unknown words of each text, beside the columns ``keep`` of ``docs``.

    Words are separated by ASCII white space.  A word that the vocabulary
    cannot spell is one token.  A null or empty text has none.
    """
    def compute(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        one = counter(vocabulary).count
        pieces = np.fromiter(map(one, words.distinct.to_numpy(zero_copy_only=False)), np.int64, len(words.distinct))[words.codes]
        sums = [np.concatenate([[0], np.cumsum(x)])[words.starts] for x in (np.maximum(pieces, 1), pieces == 0)]
        return [np.diff(words.starts), *map(np.diff, sums)]

    return from_texts(docs, keep, compute, "n_words bigint, n_tokens bigint, n_unknown bigint")


def read_vocabulary(path: str) -> MarkedVocabulary:
    """The pieces of a SentencePiece model, and whether it spells other letters by their bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = tuple(model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return MarkedVocabulary(pieces, any(map(model.is_byte, ids)))


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece counts of all ``documents``."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary, ["doc_id"])
