"""Near-duplicate components against a brute-force comparison of all pairs."""

import random

from tripyard.llm.near_duplicates import drop_near_duplicates, near_duplicates

SPACE = " \t\n\x0b\x0c\r"


def shingles(text, size):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in SPACE else c
                                for c in text or "").split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_up_rows():
    """Invented texts: random words, copies with a few words changed, and odd cases."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(1, 120)))) for i in range(60)]
    for i in range(60, 200):
        words = rng.choice(rows)[1].split(" ")
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = word()
        rows.append((i, rng.choice([" ", "\n", "\t \r"]).join(words)))
    center = [word() for _ in range(80)]
    for i in range(200, 260):  # edited from one text, at different places
        words = list(center)
        words[rng.randrange(80)] = word()
        words[rng.randrange(80)] = word()
        rows.append((i, " ".join(words)))
    rows += [(300, " ".join(center)), (301, None), (302, ""), (303, " \n "), (304, "One"), (305, "one"), (306, "one two"),
             (307, "ONE  TWO"), (308, "É"), (309, "é"), (310, "x" * 1_200_000 + " tail"), (311, "X" * 1_200_000 + "\ttail")]
    return rows


def test_components_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, id string, component int")
    for size, percent in ((3, 85), (5, 80)):
        want = brute_force(rows, size, percent)
        got = near_duplicates(docs.repartition(5), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "A b c d e f g"), (None, "a b c d e f g"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (1, 1, True), (1, 1, True), (2, 1, False), (None, None, True), (None, None, True)]
    assert drop_near_duplicates(docs).count() == 4
    assert near_duplicates(docs.limit(0)).count() == 0
