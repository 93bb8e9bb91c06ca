"""Token files against the tokenizer's own result on whole texts, and the perfect hash on its own."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordbridge.llm import token_files
from recordbridge.llm.perfect_hash import PerfectHash, key_words


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE), encoding="utf-8") as source:
        return source.read()


def plain(vocabulary: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_slots_are_a_permutation(n):
    keys = key_words(np.arange(n) * 64 - 100, np.arange(n) % 2 == 0, np.arange(n) % 3)
    assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))


def test_files_hold_whole_texts(spark, docs, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PART_KEYS", 6)
    files = token_files.write_token_files(docs, str(tmp_path), vocabulary, end=2)
    rows = [(r.doc_id, plain(vocabulary, r.text)) for r in docs.select("doc_id", "text").collect()]
    order = lambda r: (r[0] is not None, r[0] or 0)
    found = files.read(files.keys).orderBy("start").collect()
    assert [r.doc_id for r in found] == [r[0] for r in sorted(rows, key=order)]
    ids = [np.frombuffer(r.ids, "<i4").tolist() for r in found]
    assert [r.start for r in found] == [0, *np.cumsum([len(x) for x in ids])[:-1].tolist()]
    assert sorted((order((r.doc_id, 0)), x) for r, x in zip(found, ids)) == sorted((order(r), r[1]) for r in rows)
    raw = b"".join((tmp_path / r.file).read_bytes() for r in files.shards.orderBy("shard").collect())
    assert np.frombuffer(raw, "<u2").tolist() == [i for x in ids for i in x]
    for r, x in zip(found, ids):
        assert files.get(r.doc_id, r.copy).tolist() == x
    assert files.get(3, 2) is None and files.get(12345) is None and files.get(None, 1) is None


def test_one_id_over_many_shards(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SMALL_SHARD_BYTES", 64)
    rows = [(7, f"word {i}") for i in range(60)] + [(None, "x")] * 30 + [(9, "end"), (-4, "first")]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path), vocabulary)
    assert files.shards.count() > 4
    copies = [(r.doc_id, r.copy) for r in files.read(files.keys).orderBy("start").collect()]
    assert copies == [*((None, i) for i in range(30)), (-4, 0), *((7, i) for i in range(60)), (9, 0)]


def test_small_memory_gives_the_same(vocabulary, texts):
    encoder = token_files.WordEncoder(vocabulary, remembered=3)
    for text in texts * 2:
        [found] = encoder.encode([(text or "").encode()])
        assert [*found.tolist(), 2] == plain(vocabulary, text)


def test_no_documents(no_docs, vocabulary, tmp_path):
    files = token_files.write_token_files(no_docs, str(tmp_path), vocabulary)
    assert files.read(files.keys).count() == 0 and files.get(1) is None


def test_registered_columns(spark, vocabulary, tmp_path):
    rows = [(4, "Some words, here."), (2, None), (3, "<|endoftext|> it's")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_files.document_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = plain(vocabulary, text)
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == want
