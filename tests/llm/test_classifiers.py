"""Held-out accuracy on made-up texts; the insults stand for real ones."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from salesmart.llm.quality import FEATURES, LEAST_MATCHES, _labelled_features, _matches, quality_score, train_quality
from salesmart.llm.secrets import find_candidates, scan_secrets, train_forest
from salesmart.llm.toxicity import BUCKETS, ToxicityModel, fit_toxicity, subwords, toxicity_score, train_toxicity
from salesmart.operators.numbering import dense_number
from tests.llm.odd_rows import sentence

INSULTS = ["blorkhead", "gnashwit", "blorkface"]


def labelled(spark, n=300):
    rng, rows, labels = random.Random(0), [], []
    for i in range(n):
        words = sentence(rng, rng.randint(5, 200)).split()
        toxic, poor = i % 3 == 0, i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        text = " ".join(f"{w}###" for w in words) if poor else " ".join(words) + "."
        rows.append((i, text))
        labels += [(i, int(not poor), int(toxic))] * (1 + i % 2)
    rows += [(n, None), (n + 1, ""), (None, "x" * 300_000)]
    labels += [(n, None, None), (10**6, 1, 1), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


def test_quality_of_held_out_documents(spark):
    documents, labels = labelled(spark)
    model = train_quality(documents, labels.where("doc_id % 5 <> 0"))
    rows = documents.select("doc_id", quality_score(model, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 303
    held = [(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in rows if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 0]
    assert np.mean(held) > 0.95
    only_good = train_quality(documents, labels.where("quality = 1"))
    assert documents.where(quality_score(only_good, "text") < 0.3).count() == 0


def test_quality_cut_is_the_share_of_poor_labels_in_a_small_sample(spark):
    rng = random.Random(4)
    # Both classes have the same kind of text, so only their shares can set the cut.
    documents = spark.createDataFrame([(i, sentence(rng, rng.randint(5, 200))) for i in range(1000)], "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 10 > 0) as quality")
    model = train_quality(documents, labels, per_class=80)
    assert documents.where(quality_score(model, "text") < 0.3).count() < 250


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up texts. One poor document in a hundred shouts; the others have symbols.
    texts = [("kind words here. " * 20, 1), ("#@ $% words ^& " * 20, 0)] * 5000 + [("LOUD WORDS HERE! " * 20, 0)] * 50
    rows = [(i, text, label) for i, (text, label) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labelled = _labelled_features(table, table.select("doc_id", "quality"))
    ranked = dense_number(labelled, [F.col("label"), F.col("id")], "place")
    places = ranked.withColumn("place", F.col("place") - 1 - F.when(F.col("label") == 1, 5050).otherwise(0))
    matches = _matches(places, {0: 5050, 1: 5000}, np.zeros((0, len(FEATURES))))
    capitals = vector_to_array("features")[FEATURES.index("capitals")]
    assert matches.where(F.abs(capitals) > 0.3).count() == 50 * -(-LEAST_MATCHES // 5050)
    model = train_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    wrong = table.where((quality_score(model, "text") >= 0.3) != (F.col("quality") == 1))
    assert wrong.count() == 0


def test_toxicity_of_held_out_documents_and_misspellings(spark):
    documents, labels = labelled(spark)
    model = train_toxicity(documents, labels.where("doc_id % 5 <> 0"))
    rows = documents.select("doc_id", toxicity_score(model, "text").alias("score")).collect()
    held = [(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in rows if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 0]
    assert np.mean(held) > 0.9
    clean, misspelt = model.scores([b"ba ko ri ta", b"ba ko BLORKHEAAD ri"])
    assert misspelt > clean
    assert (fit_toxicity([b"a"], np.array([0])).scores([b"a", b""]) < 0.7).all()


def test_subwords_and_long_texts_in_blocks():
    grams, counts = subwords([b"ab", "éa".encode(), b"a"])
    assert counts.tolist() == [3, 3, 1] and len(grams) == 7
    weights = np.arange(1 << 17) / 1e5
    words = [f"w{i}".encode() for i in range(45_001)]
    whole = ToxicityModel(weights, 0.0).log_odds([b" ".join(words), b"w0 w1", b"..."])
    parts = ToxicityModel(weights, 0.0).log_odds([b" ".join(words[i : i + 2]) for i in range(45_000)])
    assert whole.tolist() == [parts.max(), parts[0], 0.0]


def test_secret_findings(spark):
    rng = random.Random(2)  # made-up keys

    def key():
        return "".join(rng.choices("0123456789abcdef", k=40))

    rows = [(i, f"né {key()}x token = \"{key()}\" and" if i % 2 else f"see build/cache/{key()}.bin, ok") for i in range(120)]
    rows += [(500, None), (501, ""), (502, "a" * 100_000), (503, "1" * 50_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    candidates = find_candidates(documents)
    texts = dict(rows)
    for r in candidates.collect():
        assert texts[r.doc_id][r.start : r.start + len(r.candidate)] == r.candidate
    labelled_findings = candidates.withColumn("label", candidates.before.endswith('token = "').cast("int"))
    forest = train_forest(labelled_findings.where("doc_id < 80"), ["build", "cache"])
    found = scan_secrets(documents, forest, ["build", "cache"]).where("doc_id between 80 and 119").collect()
    assert len(found) == 60
    assert all(r.is_secret == (texts[r.doc_id][r.start - 1] == '"') for r in found)
    nothing_to_learn = train_forest(labelled_findings.where("label = 1"), [])
    assert nothing_to_learn is None
    assert scan_secrets(documents, None, []).where("is_secret").count() == candidates.count()


def test_keys_of_many_forms_are_candidates(spark):
    # Made-up keys and passwords, and a published example key.
    texts = {
        'aws_secret = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"': ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"],
        "found QmFzZTY0/a+bcdefghijk==, and": ["QmFzZTY0/a+bcdefghijk=="],
        "it is abcdefghijklmnopqr== or so": ["abcdefghijklmnopqr=="],
        "see " + "k" * 300 + "7.": ["k" * 300 + "7"],
        "password=hunter2, user=someone": ["hunter2"],
        """{"db_password": "p@ss,w(rd)!", 'apiKey' => 'abcdef'}""": ["p@ss,w(rd)!", "abcdef"],
        "LetterKeyWithoutDigits then. Plain words: none....................": ["LetterKeyWithoutDigits"],
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[] for _ in texts]
    for r in find_candidates(documents).orderBy("doc_id", "start").collect():
        assert list(texts)[r.doc_id][r.start :].startswith(r.candidate)
        found[r.doc_id].append(r.candidate)
    assert found == list(texts.values())


def test_a_text_with_very_many_keys(spark):
    # A made-up list of checksums, as in a lock file.
    keys = [f"{i * 2654435761 % 2**64:020d}" for i in range(100_000)]
    documents = spark.createDataFrame([(1, "\n".join(keys)), (1, "x")], "doc_id long, text string")
    found = find_candidates(documents).orderBy("start").collect()
    assert [r.candidate for r in found] == keys
    assert [r.start for r in found] == list(range(0, 21 * len(keys), 21))


def test_one_word_in_front_does_not_change_a_toxic_passage():
    weights = np.random.default_rng(1).normal(size=BUCKETS)
    model = ToxicityModel(weights, 0.0)
    text = b"some quiet words and two loud ones"
    pairs = [b" ".join(text.split()[i : i + 2]) for i in range(6)]
    assert np.isclose(model.log_odds([text])[0], max(model.log_odds(pairs)))
    assert model.log_odds([b"zz " + text])[0] >= model.log_odds([text])[0]


def test_a_very_long_text_does_not_end_the_sample(spark):
    rows = [(i, ("rude " if i % 2 else "kind ") * 5 + str(i)) for i in range(100)] + [(100, "long " * 20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(101)], "doc_id long, toxic int")
    model = train_toxicity(documents, labels, most_bytes=10_000)
    assert model.log_odds([b"rude"])[0] > 0 > model.log_odds([b"kind"])[0]
