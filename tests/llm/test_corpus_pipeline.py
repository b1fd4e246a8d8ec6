"""The whole pipeline against its stages applied by hand, without the tables between them."""

import hashlib
import os

from tokenizers import Tokenizer

import corpus_pipeline
from hazardlens.llm import near_duplicates


def test_pipeline_equals_its_stages_by_hand(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir).collect()
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_hand = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        by_hand = stage(spark, by_hand, small_dir)
        assert by_hand.columns == docs.columns
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in by_hand.select("doc_id").collect())

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in found[::5]:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    left = docs.filter(docs.doc_id.isin([r.doc_id for r in found]))
    assert near_duplicates.near_duplicates(left).filter("NOT kept").count() == 0
