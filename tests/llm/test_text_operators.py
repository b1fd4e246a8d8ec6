"""Text operators against plain Python on small and odd texts.  All texts are made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from hazardlens.llm.chunk_encoding import TextDecoder, encode_chunked
from hazardlens.llm.near_duplicates import EMPTY, joined_sets, sketches
from hazardlens.llm.piece_counts import PieceCounter, read_vocabulary
from hazardlens.llm.quality_classifier import estimate_prior
from hazardlens.llm.quality_rules import text_counts
from hazardlens.llm.source_mix import share_out
from hazardlens.llm.text_features import SIZE, LinearModel, frequencies, probabilities
from hazardlens.llm.vector_links import linked
from hazardlens.llm.word_encoding import TextEncoder

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n ", "a\na\n\n \n \na\r\na\r", "a b c d e f g h a b c d e f g h", "x x x x x x x x x", "İstanbul ΑΣ é, ≮",
       "<|endoftext|>x<|ENDOFTEXT|> a", "it's I'M don't.. a.,b \x1c\x1dq", "日本語 123４５ ½", "a\u0000b \x85 c", "The end. " * 400]


def counts_of(text):
    text, seen, repeated = text or "", set(), 0
    words = re.findall(WORD, text)
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_counts_match_plain_python():
    found = text_counts(pa.array(ODD, pa.string()))
    for k, text in enumerate(ODD):
        assert tuple(int(x[k]) for x in found.values()) == counts_of(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_encode_and_decode_as_the_library_does(name):
    coder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    decoder = TextDecoder(coder.tokenizer)
    ids, starts = encode_chunked(pa.array(ODD, pa.string()), coder, mean_words=3)
    for k, text in enumerate(ODD):
        own, whole = ids[starts[k]:starts[k + 1]], coder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert own.tolist() == whole
        assert decoder.decode(own).decode() == coder.tokenizer.decode(whole, skip_special_tokens=False)


def test_piece_counts_match_greedy_word_pieces():
    pieces = ["a", "ab", "abcd", "##b", "##c", "##cd", "##d", "##de", "b", "##abc", "x"]
    greedy = models.WordPiece({p: i for i, p in enumerate(pieces + ["[UNK]"])}, unk_token="[UNK]")
    counter, rng = PieceCounter(tuple(pieces)), np.random.default_rng(1)
    for word in {"".join(rng.choice(list("abcdex"), rng.integers(1, 9))) for _ in range(800)}:
        found = [t.value for t in greedy.tokenize(word)]
        assert counter.count(word) == (0 if found == ["[UNK]"] else len(found)), word


def test_piece_counts_spell_every_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter, library = PieceCounter(read_vocabulary(path)), SentencePieceProcessor(model_file=path)
    for word in ["2024", "ñ", "ñu", "今天天气很好，我们去公园散步。", "สวัสดีครับ", "###", "a▁b", "▁", "🦕x", "\u0000", "龘龘a"]:
        assert counter.count(word) == len(library.encode(word)), word


def test_sketches_fill_every_place_and_estimate_similarity():
    rng = np.random.default_rng(2)
    shared, one, two = (rng.integers(0, 2 ** 63, n).astype(np.uint64) for n in (800, 100, 100))
    sets = [np.unique(np.concatenate(x)) for x in ([shared, one], [shared, two], [one[:1]], [one[:0]])]
    made = sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 512)
    assert (made[:3] != EMPTY).all() and (made[3] == EMPTY).all()
    assert abs((made[0] == made[1]).mean() - 0.8) < 0.07


def test_joined_sets_follow_chains():
    sets = [np.arange(0, 100), np.arange(8, 108), np.arange(16, 116), np.arange(500, 520)]
    joined = joined_sets(np.concatenate(sets).astype(np.uint64), np.cumsum([0, *map(len, sets)]), 80)
    assert joined.tolist() == [0, 0, 0, 3]  # the first and third are only 72 percent alike


def test_vector_links_match_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([c + rng.normal(size=(40, 8)) * s for c, s in zip(centres, np.linspace(0, 1, 12))])
    x /= np.linalg.norm(x, axis=1)[:, None]
    a, b = x[::2], x[1::2]
    here, there, root = linked(a, b, 0.93)
    close = a @ b.T >= 0.93
    assert (here == close.sum(1)).all() and (there == close.sum(0)).all()
    for i, j in zip(*np.nonzero(close)):
        assert root[i] == root[len(a) + j]


def test_shares_stop_at_three_times_the_size():
    shares = share_out(np.array([10.0, 100.0, 0.0, 1000.0]), np.array([5.0, 2.0, 1.0, 5.0]), 1110.0, 3)
    assert np.allclose(shares, [30, 300, 0, 780])  # the second reaches its limit only with what the first leaves


def test_prior_is_close_to_the_true_share():
    rng = np.random.default_rng(4)
    good, mixed = rng.normal(3, 1, 3000), np.concatenate([rng.normal(3, 1, 2100), rng.normal(-3, 1, 900)])
    assert abs(estimate_prior(good, mixed) - 0.7) < 0.05


def test_scores_equal_the_product_with_frequencies():
    rng = np.random.default_rng(5)
    model, texts = LinearModel(rng.normal(size=SIZE), 0.3, 1.5, -0.2), pa.array(ODD, pa.string())
    odds = (frequencies(texts) @ model.weights + 0.3) * 1.5 - 0.2
    assert np.allclose(probabilities(texts, model), 1 / (1 + np.exp(-odds)), atol=1e-4)
