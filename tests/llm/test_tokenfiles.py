"""Token files: the same ids as the tokenizer gives, and answers equal to plain searches."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from proteodelta.llm import queries, tokenfiles


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def odd_texts() -> list[str | None]:
    """Made-up texts in which spaces, marks, accents and special tokens meet in any order."""
    rng = random.Random(5)
    parts = ["the", "It's", "'s", " ", "  ", "\n", "\t", " ", "　", "\x1c", ",", "...", "!?", "é", "É", "naïve", "12", "x1", "日本", "\U0001f600", "can't,", "<|endoftext|>", "<|", "'", "\r\n"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [None, "", " ", "\n\n", "a" * 5000]


def plain_ids(file: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_encode_like_whole_texts(tokenizer_file, monkeypatch):
    texts = odd_texts()
    expected = plain_ids(tokenizer_file, texts)
    monkeypatch.setattr(tokenfiles, "KNOWN_PIECES", 3000)
    encoder = tokenfiles.Encoder(tokenizer_file)
    for at in range(0, len(texts), 500):
        ids, starts = encoder.encode(pa.array(["skipped", *texts[at : at + 500]]).slice(1))
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == expected[at : at + 500]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_wavelet_matrix_answers_like_a_list(size):
    ids = np.random.default_rng(size).choice([0, 1, 2, 7, 300, 50256], size).astype(np.uint32)
    built = tokenfiles.WaveletMatrix.of(ids)
    matrix = tokenfiles.WaveletMatrix.from_bytes(size, built.to_bytes())
    assert matrix.all().tolist() == ids.tolist()
    assert matrix.access(np.arange(size)).tolist() == ids.tolist()
    for wanted in (0, 2, 7, 8, 50256, 1 << 20):
        assert matrix.find(wanted).tolist() == np.flatnonzero(ids == wanted).tolist()
        assert matrix.count(wanted, size // 3, size // 2) == (ids[size // 3 : size // 2] == wanted).sum()


def test_files_hold_documents_in_order(spark, tmp_path, tokenizer_file, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer_file))
    texts = odd_texts()[-300:]
    rows = [(i * 3 % 307, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.token_files(spark, str(tmp_path)).collect()}
    start = 0
    for (doc, _, _), ids in sorted(zip(rows, plain_ids(tokenizer_file, texts), strict=True)):
        ids = np.array([*ids, 2], "<u4")
        assert tuple(found[doc]) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(rows)


def test_shards_split_between_documents_and_answer_searches(spark, tmp_path, tokenizer_file):
    # Ids of text, null and repeated ids, and an empty table.
    rows = [("b", "the cat, the dog"), (None, None), ("a", "the"), ("a", "the"), (None, "the")]
    docs = spark.createDataFrame(rows, "name string, body string")
    for name, table in (("some", docs), ("none", docs.where("false"))):
        tokenfiles.write_tokens(table, f"{tmp_path}/{name}", tokenizer_file, 2, "name", "body")
    the = plain_ids(tokenizer_file, [" the"])[0][0]
    first = plain_ids(tokenizer_file, ["the"])[0][0]
    assert [tuple(r) for r in tokenfiles.find_tokens(spark, f"{tmp_path}/some", the).collect()] == [("b", 3)]
    assert sorted(str(r.id) for r in tokenfiles.find_tokens(spark, f"{tmp_path}/some", first).collect()) == ["None", "a", "a", "b"]
    assert tokenfiles.read_tokens(spark, f"{tmp_path}/some").count() == 5
    assert tokenfiles.read_tokens(spark, f"{tmp_path}/none").count() == 0
