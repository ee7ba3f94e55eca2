"""Text measures against plain Python counts."""

import random
import re

from tripyard.llm.quality_rules import STOP_WORDS, Rule, apply_rules, drop_low_quality, measure


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            sum(w.lower() in STOP_WORDS for w in words))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["a ", "b ", "é", "🙂 ", "\n", "\t", "#", "&", "c\x0b", " ", " d"]) for _ in range(rng.randint(0, 200)))
             for _ in range(150)]
    texts += [None, "", " ", "\n\n", "a", "x y z w v u t s " * 2, "x y z w v u t s " * 40, "one two\none two\n \n \n", "a b c d e f g"]
    docs = spark.createDataFrame([(i, t, 1.0, "r") for i, t in enumerate(texts)], "doc_id long, text string, measures double, row string")
    rows = measure(docs).select("row.doc_id", "measures.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_stop_words) for r in rows}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_and_columns(spark):
    good = " ".join(f"the word{i}" for i in range(15))
    docs = spark.createDataFrame([(1, good, "a"), (1, good, "a"), (None, None, None), (3, "few words", "b"), (4, "spam now " * 50, "c")],
                                 "doc_id long, text string, passes string")
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]
    assert apply_rules(docs, (Rule("n_words", high=5),)).where("passes").count() == 2
    assert drop_low_quality(docs.limit(0)).count() == 0


def test_text_without_function_words_is_dropped(spark):
    # all texts are made up for this test
    clean = {
        "en": "The ferry left early in the morning and most of the passengers stayed on deck to watch the harbour lights fade behind them",
        "de": "Die Bäckerei am Markt ist seit Jahren beliebt und das Brot wird jeden Morgen von der Familie mit großer Sorgfalt gebacken",
        "fr": "Le marché de la ville est ouvert dans la matinée et les habitants y trouvent des légumes que les fermiers apportent pour eux",
        "es": "El tren de la mañana sale con retraso y los viajeros esperan en el andén por una hora del día que nadie quiere perder",
    }
    junk = {
        "letters": " ".join(f"tion{chr(97 + i)}er ingth{chr(97 + i)}" for i in range(20)),
        "keywords": " ".join(f"cheap{i} watches{i} online{i} discount{i}" for i in range(10)) + " the",
    }
    docs = spark.createDataFrame([*clean.items(), *junk.items(), ("capitals", clean["en"].upper())], "doc_id string, text string")
    assert {r.doc_id for r in drop_low_quality(docs).collect()} == {*clean, "capitals"}


def test_documents_are_measured_once(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(drop_low_quality(docs)).count("split(") <= plan(apply_rules(docs)).count("split(")


def test_function_words_are_not_asked_of_other_languages(spark):
    # made-up text in Finnish
    text = "Laiva lähti satamasta varhain aamulla ja useimmat matkustajat jäivät kannelle katsomaan kuinka kaupungin valot katosivat hitaasti sumuun heidän takanaan kun aurinko nousi"
    docs = spark.createDataFrame([(1, text, "fi"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in drop_low_quality(docs).collect()] == [1]
