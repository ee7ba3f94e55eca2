"""Repeated paragraphs: planted copies are cut once each, everything else stays."""

import random

import numpy as np

from tripyard import session
from tripyard.llm import near_copies, repeated_paragraphs as paragraphs_module, shared_passages as shared_passages_module
from tripyard.llm.repeated_paragraphs import drop_repeated_paragraphs, repeated_paragraphs
from tripyard.llm.shared_passages import shared_passages
from tripyard.operators import components as components_module


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def test_planted_passages_are_found_and_clean_documents_left(spark):
    rng = random.Random(11)
    passages = [made_up_words(rng, 60) for _ in range(8)]
    rows, held = [], {}
    for i in range(160):
        words = made_up_words(rng, rng.randint(30, 200))
        if i % 2:
            p, at = rng.randrange(8), rng.randint(0, len(words))
            passage = list(passages[p])
            kind = i % 6
            if kind == 1:  # in the middle of a line
                words[at:at] = passage
            elif kind == 3:  # a paragraph of its own
                words[at:at] = ["\n" + passage[0], *passage[1:-1], passage[-1] + "\n"]
            else:  # a paragraph with one word changed
                passage[30] = "changed"
                words[at:at] = ["\n" + passage[0], *passage[1:-1], passage[-1] + "\n"]
            held.setdefault(p, []).append(i)
        rows.append((i, " ".join(words), "x"))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, cluster string")
    found = repeated_paragraphs(docs).collect()
    assert {r.doc_id for r in found} == {i for ids in held.values() for i in ids}
    after = {r.doc_id: r.text for r in drop_repeated_paragraphs(docs).collect()}
    assert len(after) == len(rows) + 2 and after[900] is None and after[901] == ""
    for i, text, _ in rows:
        assert i % 2 or after[i] == text
    for p, ids in held.items():
        core = " ".join(passages[p][15:29])
        assert sum(core in after[i] for i in ids) == 1, (p, [i for i in ids if core in after[i]])


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(made_up_words(random.Random(2), 70))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, "short")], "doc_id long, text string")
    assert repeated_paragraphs(docs).where("removed").count() == 0
    assert drop_repeated_paragraphs(docs).count() == 5
    assert repeated_paragraphs(docs.limit(0)).count() == 0


def test_passages_inside_lines_are_cut_whole(spark):
    rng = random.Random(5)
    rows, plain = [], {}
    for p in range(40):
        passage = made_up_words(rng, rng.randint(35, 60))
        for copy in range(2):
            before, after = made_up_words(rng, rng.randint(0, 40)), made_up_words(rng, rng.randint(0, 40))
            rows.append((2 * p + copy, " ".join([*before, *passage, *after])))
            plain[2 * p + copy] = [*before, *after] if copy else [*before, *passage, *after]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_paragraphs(docs, min_words=1000).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.removed) for r in found) == [(i, i - i % 2, i % 2 == 1) for i in range(80)]
    assert all(len({r.cluster for r in found if r.doc_id // 2 == p}) == 1 for p in range(40))
    assert {r.doc_id: r.text.split() for r in drop_repeated_paragraphs(docs).collect()} == plain


def test_passages_of_hot_grams_and_ranges(spark, monkeypatch):
    """Every byte that a plain search finds repeated is covered, with ranges so small that equal anchors fall into several."""
    rng = random.Random(8)
    hot, other = made_up_words(rng, 45), made_up_words(rng, 45)
    rows = []
    for i in range(60):
        own = made_up_words(rng, 30)
        rows.append((i, " ".join([*own[:15], *hot, *own[15:], *(other if i % 3 == 0 else []), *own[:3]])))
    rows.append((-5, " ".join([*hot, *hot, *hot])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(type(docs), "repartitionByRange", lambda df, *order, _old=type(docs).repartitionByRange: _old(df, 12, *order))
    found = shared_passages(docs, 150).collect()
    texts = {i: t.encode() for i, t in rows}
    for r in found:
        firsts = [f for f in found if not f.removed and f.cluster == r.cluster]
        assert texts[r.doc_id][r.start : r.end].split() in [texts[f.doc_id][f.start : f.end].split() for f in firsts]
        assert {f.doc_id for f in firsts} == {r.first_doc_id}
    for i, text in texts.items():
        covered = bytearray(text)
        for r in found:
            if r.doc_id == i and r.removed:
                covered[r.start : r.end] = b"\x00" * (r.end - r.start)
        left = bytes(covered).decode(errors="ignore")
        assert (" ".join(hot) in left) == (i == -5) and (" ".join(other) in left) == (i == 0)


def test_intermediate_tables_are_deleted_on_the_way(spark, monkeypatch):
    """Of the tables saved for the search, only those that the result reads are still there."""
    made, deleted = [], []
    for module in (near_copies, shared_passages_module, paragraphs_module, components_module):
        monkeypatch.setattr(module, "saved", lambda df, label, _old=session.saved: made.append(label) or _old(df, label))
        monkeypatch.setattr(module, "discard", lambda *tables, _old=session.discard: deleted.extend(tables) or _old(*tables))
    text = " ".join(made_up_words(random.Random(3), 70))
    found = repeated_paragraphs(spark.createDataFrame([(1, text), (2, text), (3, "short")], "doc_id long, text string"))
    assert len(made) - len(deleted) == 3 and {"paragraph-clusters", "clusters", "places"} <= set(made)
    assert {(r.doc_id, r.removed) for r in found.collect()} == {(1, False), (2, True)}


def test_texts_are_not_cut_again_for_the_result(spark):
    """The places of repeated paragraphs come from saved tables, not from another pass over all texts."""
    text = " ".join(made_up_words(random.Random(4), 70))
    found = repeated_paragraphs(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert "MapInArrow" not in found._jdf.queryExecution().toString()


def test_packed_numbers_come_back():
    numbers = np.array([[0, -1, 2**31 - 1], [-(2**31), 300, 7], [5, 6, 70_000]])
    packed = shared_passages_module._packed(numbers)
    assert shared_passages_module._unpacked(packed, 3).tolist() == numbers.tolist()
    assert shared_passages_module._unpacked(packed.slice(1, 2), 3).tolist() == numbers[1:].tolist()
    assert shared_passages_module._unpacked(shared_passages_module._packed(numbers[:0]), 3).shape == (0, 3)
