"""The whole pipeline on a small table."""

import random

import corpus_pipeline
from tripyard.llm.byte_bpe import RankTable, default_rank_file


def test_pipeline_decisions_take_effect(spark, scratch_dir):
    rng = random.Random(7)
    text = lambda n: " the ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))
    rows = [(i, f"the {text(80)}", "en", f"s{i % 3}", 1) for i in range(90)]
    rows += [(100 + i, rows[i][1], "en", "s0", 1) for i in range(10)]  # exact copies
    rows += [(200, "too short", "en", "s0", 1), (201, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality_rules", "near_dedup", "substring_dedup", "source_mixing", "byte_level_bpe"]
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, scratch_dir)
        assert docs.columns == before.columns, name
        if name == "near_dedup":
            assert {r.doc_id for r in docs.collect()} == set(range(90))
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {i: t for i, t, *_ in rows}
    assert 100 < len(found) <= 180 and all(bytes(r.utf8_text).decode() == texts[r.doc_id] for r in found)


def test_encoded_corpus_keeps_its_token_ids(spark, scratch_dir):
    texts = ["the ferry left early", "", "Über 🙂\n\n x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding = RankTable(default_rank_file()).encoding()
    found = corpus_pipeline.encoding_stage(spark, docs, scratch_dir).collect()
    assert {r.doc_id: encoding.decode(r.ids) for r in found} == dict(enumerate(texts))
    assert all(len(r.ids) == r.n_tokens for r in found)
