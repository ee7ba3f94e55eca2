"""Encoding equals the tokenizer library on whole texts, and decoding gives the bytes back."""

import hashlib
import random
import re

from tripyard.llm.byte_bpe import RankTable, decode, default_rank_file, encode, encode_and_decode


def test_chunked_encoding_equals_whole_text_encoding(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice(["the ", " a", "  ", "\n", "\t", "é", "don't", "'s", "12", "!", "x", "中文", "🙂", " "])
                        for _ in range(rng.randint(0, 400)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "a" * 3000), (103, "word " * 500), (103, "word " * 500), (None, "null id " * 100),
             (104, " " * 900), (105, "x" * 290 + "   \t  y " * 60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int")
    encoding = RankTable(default_rank_file()).encoding()
    want = sorted((str(i), encoding.encode_ordinary(t or "")) for i, t in rows)
    encoded = encode(docs, chunk_chars=100, overlap_chars=40)
    assert sorted((str(r.doc_id), list(r.ids)) for r in encoded.collect()) == want
    assert sorted((str(r.doc_id), list(r.ids)) for r in encode(docs).collect()) == want
    decoded = sorted((str(r.doc_id), bytes(r.decoded), r.n_tokens, r.ids_sha256) for r in decode(encode(docs)).collect())
    assert decoded == sorted(
        (str(i), (t or "").encode(), len(ids := encoding.encode_ordinary(t or "")),
         hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()) for i, t in rows)
    assert decode(encode(docs.limit(0))).count() == 0


def test_encoding_and_decoding_share_a_process(spark):
    texts = [(1, "a short text"), (2, None), (3, "word " * 60), (3, "word " * 60), (4, "x" * 250)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = lambda df: sorted((r.doc_id, r.n_tokens, r.ids_sha256, bytes(r.decoded), list(r.ids)) for r in df.collect())
    found = encode_and_decode(docs, keep_ids=True, chunk_chars=100, overlap_chars=40)
    assert rows(found) == rows(decode(encode(docs), keep_ids=True))
    branches = re.split(r"\n[:+]- ", found._jdf.queryExecution().optimizedPlan().toString())
    assert branches[0].startswith("Union") and branches[1].count("MapInArrow") == 1  # the texts encoded whole
