import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from riskloom.llm.byte_bpe import PATTERN, decode, document_tokens, encode, rank_file
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_file().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_character_and_odd_texts(spark, reference):
    rng = random.Random(5)
    places = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} " for c in places[i:i + 4000]) for i in range(0, len(places), 4000)]
    texts += [t for t in odd_texts()] + ["<|endoftext|>", "a" * 3000, " " * 3000, "ab" * 999]
    texts += ["".join(rng.choices("aabs té\n'.,0я👍", k=rng.randrange(60))) for _ in range(500)]
    rows = encode(documents(spark, texts), rank_file()).collect()
    assert len(rows) == len(texts)
    assert all(r.ids == reference.encode_ordinary(texts[r.doc_id] or "") for r in rows)
    tokens = encode(documents(spark, texts), rank_file())
    assert {r.doc_id: (bytes(r.data), r.text) for r in decode(tokens, rank_file()).collect()} == {
        i: ((t or "").encode(), t or "") for i, t in enumerate(texts)}


def test_offsets_and_split_characters(spark, reference):
    texts = ["", "naïve 𝒳𝒴 текст 👍🏽 ok", None, "漢字かな"]
    for r in encode(documents(spark, texts), rank_file(), offsets=True).collect():
        text, at = texts[r.doc_id] or "", 0
        owner = [k for k, c in enumerate(text) for _ in c.encode()]  # character of each byte
        for id_, start, end in zip(r.ids, r.starts, r.ends, strict=True):
            size = len(reference.decode_single_token_bytes(id_))
            assert (start, end) == (owner[at], owner[at + size - 1] + 1)
            at += size
        assert at == len(owner)
    ids = reference.encode_ordinary("𝒳y")
    assert len(ids) > 2
    frame = spark.createDataFrame([(1, ids[:1]), (2, ids), (None, None), (3, [ids[-1], 10**6, -4, None])], "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in decode(frame, rank_file()).collect()}
    assert got == {1: "�", 2: "𝒳y", None: "", 3: "y"}


def test_digests_of_real_documents(spark, data_root, reference):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, f"{data_root}/odd").collect()}
    expected = {}
    for i, text in texts.items():
        ids = reference.encode_ordinary(text)
        expected[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert got == expected
    assert encode(documents(spark, ["x"]).limit(0), rank_file()).count() == 0
