"""License notices against comparing every block of words with every template."""

import random
import re

from tripyard.llm.license_notices import PHRASES, SPARE_WORDS, TEMPLATES, license_notices


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def brute_force(text, threshold=0.8):
    found = words(text)
    places = sorted((i, label) for label, phrase in PHRASES for i in range(len(found))
                    if found[i : i + len(phrase.split())] == phrase.split())
    notices = set()
    for n, word in enumerate(found):
        own = [(label, t.split(), names.split()) for label, t, names in TEMPLATES if names.split()[0] == word]
        before = max((t.index(word) for _, t, _ in own), default=0) + SPARE_WORDS
        after = max((len(t) - t.index(word) for _, t, _ in own), default=0) + SPARE_WORDS
        block = set(found[max(0, n - before) : n + after])
        overlap = [(len(block & set(t)), label, len(set(t))) for label, t, names in own if set(names) <= block]
        overlap = [o for o in overlap if o[0] >= threshold * o[2]]
        notices |= {(n, label, o / size) for o, label, size in overlap if o == max(overlap)[0]}
    return len(found), places, notices


def test_notices_equal_comparison_with_every_template(spark):
    rng = random.Random(4)
    vocabulary = sorted({w for _, t, _ in TEMPLATES for w in t.split()}) + ["Über", "ocean", "MIT", "é", "x1"]
    rows = []
    for i in range(200):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = [rng.choice(vocabulary) for _ in range(rng.randint(0, 6))]
            if rng.random() < 0.6:
                notice = rng.choice(TEMPLATES)[1].split()
                line += [w.upper() if rng.random() < 0.2 else w for w in notice if rng.random() < 0.95]
            lines.append(rng.choice([" ", "-", ", ", "/"]).join(line))
        rows.append((i, "\n".join(lines)))
    rows += [(900, None), (901, ""), (902, "cc by nc cc by nc"), (903, "Under the MIT license"), (903, "Under the MIT license"), (None, "CC-BY-NC")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, label string")
    key = lambda row: str(row)
    got = sorted(((r.doc_id, r.n_words, sorted((p.place, p.label) for p in r.phrases),
                   sorted({(n.place, n.label, n.containment) for n in r.notices})) for r in license_notices(docs).collect()), key=key)
    want = sorted(((i, n, places, sorted(notices)) for i, t in rows for n, places, notices in [brute_force(t)]), key=key)
    assert got == want
    assert license_notices(docs.limit(0)).count() == 0


def test_copies_of_a_text_keep_its_notice(spark):
    notice = "Binary forms are licensed under the GNU General Public License version 3"
    plain = [(100 + i, f"Licensed under the GNU General Public License version 3 part {i}") for i in range(20)]
    for copies in (1, 2, 10):
        docs = spark.createDataFrame([*((i, notice) for i in range(copies)), *plain], "doc_id long, text string")
        found = {r.doc_id: {n.label for n in r.notices} for r in license_notices(docs).where("doc_id < 100").collect()}
        assert found == {i: {"gpl-3"} for i in range(copies)}


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [{n.label for n in r.notices} for r in license_notices(docs).orderBy("doc_id").collect()]


def test_notices_wrapped_over_two_lines(spark):
    assert labels(spark, [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
    ]) == [{"bsd"}, {"mpl-2"}]


def test_a_label_needs_the_words_that_name_the_license(spark):
    assert labels(spark, [
        "Licensed under the Apache License", "Licensed under the BSD license", "licensed under the GNU General Public License",
        "Licensed under the MIT license or the Apache License, Version 2.0", "Licensed under the license of the shop",
    ]) == [{"apache"}, {"bsd"}, {"gpl"}, {"mit", "apache-2"}, set()]
