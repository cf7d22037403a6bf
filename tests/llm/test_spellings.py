"""Spelling variants against a comparison of all pairs of words, on texts made up here."""

import random
from collections import Counter

import pytest

from reviewscope.llm import spellings


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows, form = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if _near(w, v))
        if near and -near[0][0] >= 2 * n:
            form[w] = near[0][1]
        rows[w] = (form.get(w), n, len(near), words[form[w]] if w in form else None)
    def root(w):
        return root(form[w]) if w in form else w
    return {w: (f, root(w), *rest) for w, (f, *rest) in rows.items()}


def _edited(r, word):
    at, letter = r.randrange(len(word)), r.choice("abcdefgéßØ")
    return r.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


@pytest.mark.parametrize("block", [7, 2048])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "BLOCK", block)
    r = random.Random(5)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(5, 8))) for _ in range(60)] + ["a" * 1030, "a" * 1031, "abcde", "acbde"]
    for _ in range(250):
        words.append(_edited(r, r.choice(words)))
    counts = {w: r.choice([1, 2, 3, 4, 7, 20, 50]) for w in words}
    tokens = [w for w, n in counts.items() for _ in range(n)]
    r.shuffle(tokens)
    texts = [" ".join(tokens[i : i + 50]) for i in range(0, len(tokens), 50)]
    got = spellings.group_spellings(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    assert {g.word: (g.form, g.root, g.n, g.n_near, g.form_n) for g in got} == _expected(counts)
    assert len(got) == len({g.word for g in got})


def test_words_end_at_any_other_character(spark):
    texts = ["Hello,hello_HELLO 漢hello漢", "Éclair éclair1Éclair × Éclair", None, "", "hell hell hell", "ŝhello"]
    counts = {r.word: r.n for r in spellings.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert counts == Counter({"hello": 5, "Éclair": 3, "éclair": 1, "×": 1, "hell": 3})


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
    assert spellings.group_spellings(spark.createDataFrame([], "text string")).collect() == []
