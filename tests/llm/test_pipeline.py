"""Stages of the corpus pipeline on odd rows, made up here."""

import random

import corpus_pipeline


def test_null_and_repeated_ids(spark):
    r = random.Random(2)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(500)]
    a, b, c = (" ".join(r.choice(words) for _ in range(150)) for _ in range(3))
    rows = [(7, a, "en"), (7, b, "en"), (7, b, "en"), (None, c, "en"), (9, c + " end", None), (None, None, None), (3, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    # One of each group stays: those without words are one, null ids come first.
    assert sorted(map(tuple, kept), key=str) == sorted([(7, a, "en"), (7, b, "en"), (None, c, "en"), (None, None, None)], key=str)
    good = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert good.columns == docs.columns and {x.text for x in good.collect()} <= {a, b, c, c + " end"}
    assert sum(x.text == b for x in good.collect()) in (0, 2)  # repeated rows are judged alike
