"""The text operators against brute-force versions and exact round trips, on rows made up here."""

import base64
import gc
import os
import random
import weakref
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from reviewscope.llm import chat, decontamination, fertility, lines, packing, quality, samples, simhash, surrogates, text, token_files, toxicity
from reviewscope.llm.components import connected_components
from reviewscope.llm.range_coder import BLOCK, _Model, compress, decompress
from reviewscope.llm.token_ids import TextEncoder, encoder

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [None, "", " ", "\n\n", "a", "a  b\t c\r\n", "Ünïcode 漢字 🎉 é", "x " * 30_000, "one two three four", "one two three four", "</turn> ### \\h \\\\"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)


def _random_texts(n, seed=1):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(400)]
    return [" ".join(r.choice(words) for _ in range(r.randint(60, 200))) for _ in range(n)]


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    bench = spark.createDataFrame([(1, None), (2, "one two three four")], "item_id int, text string")
    for texts in (ODD, []):
        docs = _docs(spark, texts)
        n = len(texts)
        assert fertility.fertility_rules(docs, fertility.vocabulary_path()).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert surrogates.replace_private_data(docs, "k").count() == n
        assert {r.doc_id for r in decontamination.find_passages(docs, bench).collect()} == ({8, 9} if n else set())
        assert decontamination.without_passages(docs, bench).count() == max(0, n - 2)
        lines.drop_repeated_lines(docs).collect()
        assert packing.pack_documents(docs, BPE).select("doc_id").distinct().count() == n


def test_rule_counts(spark):
    texts = ["a b c a b c d", "x\nx\n \nx y", "#$ | é", ""]
    got = fertility.fertility_rules(_docs(spark, texts), fertility.vocabulary_path()).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [
        (7, 7, 0, 0, 6), (4, 4, 0, 1, 0), (3, 4, 3, 0, 0), (0, 0, 0, 0, 0),
    ]
    assert all(r.base_failed and not r.kept for r in got)


def test_token_ids_equal_the_tokenizer():
    texts = [t or "" for t in ODD] + ["it's  'tis", " \n \n x", "Hi<|endoftext|> you", "a\n\n\nb", "\x00 \x1f x"]
    code = encoder(BPE)
    ids, sizes = code.encode(pa.array(texts, pa.large_string()))
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    assert [p.tolist() for p in parts] == [code.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    endings = ["", ".", "...", "'", "'.", '!")', "_", "$$$", "<|"]
    texts = [f"so {word}{end} {word}" for word in ("quarrystone", "é", "naïveté", "ª", "don't", "x2", "a×", "e\u0301") for end in endings]
    code = TextEncoder(BPE)
    ids, sizes = code.encode(pa.array(texts, pa.large_string()))
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    assert [p.tolist() for p in parts] == [code.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    assert [w for w in code.slot if "quarrystone" in w] == ["quarrystone"]


def test_fingerprints_follow_their_definition():
    for text in ["The cat SAT on the mat again", "two words", "", "É a b c d", *_random_texts(3)]:
        words = text.encode().lower().split()
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0
        assert simhash.simhash(text.encode()) == want


@pytest.mark.parametrize("size", [1, 64])
def test_fingerprint_links_give_all_components(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "LIST_SIZE", size)  # 1: midpoints alone; 64: pairs
    r = random.Random(4)
    prints = [r.getrandbits(64) for _ in range(15)]
    for _ in range(60):
        prints.append(r.choice(prints) ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    parent = {p: p for p in prints}

    def root(p):
        return p if parent[p] == p else root(parent[p])

    for a, b in combinations(prints, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    got = {row.node: row.component for row in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {1}


def test_repeated_lines_against_all_pairs(spark):
    r = random.Random(3)
    base = [" ".join(r.choice("abcdefgh") for _ in range(r.choice([3, 8, 9, 10]))) for _ in range(10)]

    def edited(line):
        words, kind = line.split(), r.random()
        at = r.randrange(len(words))
        if kind < 0.3:
            words[at] = "x"
        elif kind < 0.6:
            del words[at]
        elif kind < 0.8:
            words.insert(at, "y")
        return " ".join(words)

    texts = ["\n".join(r.choice([edited(r.choice(base)), r.choice(base).upper(), "", " "]) for _ in range(r.randint(0, 5))) for _ in range(80)]
    seen, want = [], {}
    for i, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            words = line.lower().split()
            long = lambda w: len(w) >= lines.MIN_WORDS
            if words and any(words == v or (long(words) and long(v) and lines.one_word_apart(" ".join(words), " ".join(v))) for v in seen):
                want.setdefault(i, []).append(k)
            if words:
                seen.append(words)
    assert {row.doc_id: row.lines for row in lines.repeated_lines(_docs(spark, texts)).collect()} == want


def test_longer_lines_may_differ_in_more_words(spark, monkeypatch):
    monkeypatch.setattr(lines, "SAMPLE", 1.0)  # so that some runs count as common
    r = random.Random(6)
    opening = [f"o{i}" for i in range(12)]
    base = [opening * (i % 2) + [r.choice("abcdefghijklmnop") for _ in range(r.choice([4, 6, 18, 20, 21, 35, 60]))] for i in range(16)]
    made = []
    for _ in range(220):
        words = list(r.choice(base))
        for _ in range(r.randint(0, len(words) // 10 + 1)):
            at = r.randrange(len(words))
            words[at : at + r.randint(0, 1)] = r.choice([[], ["x"], ["y"]])
        made.append(words)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    def close(a, b):
        least = min(len(a), len(b))
        return a == b or (least >= 4 and edits(a, b) <= max(1, least // 10))

    want = {i for i, a in enumerate(made) if any(close(a, b) for b in made[:i])}
    got = {row.doc_id for row in lines.repeated_lines(_docs(spark, [" ".join(w) for w in made])).collect()}
    assert got == want and 50 < len(want) < 215


def test_long_lines_send_few_hashes(spark):
    r = random.Random(8)
    text = "\n".join(" ".join(f"w{r.randrange(5000)}" for _ in range(100)) for _ in range(50))
    sent = [len(row.hashes) for row in lines.line_hashes(_docs(spark, [text + "\n" + text]), "doc_id", "text").collect()]
    assert 50 * 11 <= sum(sent) < 50 * 11 * 2.5  # a line of 100 words may have 10 edits; equal lines send them once


def test_edited_passages_are_found():
    r = random.Random(5)
    passages = [t[:250] for t in _random_texts(20)]
    index = decontamination.PassageIndex(passages)
    seen = index.seen()
    for i, passage in enumerate(passages):
        text = list(passage)
        for _ in range(int(index.edits[i])):
            at = r.randrange(len(text))
            text[at : at + r.randint(0, 1)] = r.choice(["", "z", "q"])
        whole = _random_texts(1, seed=99)[0] + " " + "".join(text).upper() + " " + _random_texts(1, seed=98)[0]
        found = index.matches(pa.array([whole], pa.large_string()), seen)
        assert [(f[0], f[1]) for f in found] == [(0, i)] and found[0][2] <= index.edits[i]


def test_documents_with_a_part_of_a_passage_go(spark):
    a, b, c = (t[:150] for t in _random_texts(3, seed=12))
    other = _random_texts(4, seed=13)
    bench = spark.createDataFrame([(1, f"{a}\n{b[:60]}\nyes or no\n{c}")], "item_id int, text string")
    texts = [other[0], f"{other[1]}\n{b[:30]}q{b[31:60]}\n{other[2]}", f"{other[2]} {c[10:]}", f"{other[3]}\nyes or no\n", f"x\n{a}"]
    assert {r.doc_id for r in decontamination.without_passages(_docs(spark, texts), bench).collect()} == {0, 3}


def test_cuts_are_the_cheapest():
    r = random.Random(2)
    for _ in range(200):
        length, places = r.randint(3, 12), [0]
        for _ in range(r.randint(1, 30)):
            places.append(places[-1] + r.randint(1, min(length, 5)))
        costs = [0] + [r.choice([0, 1, 6]) for _ in places[1:]]
        best = [0] + [10**9] * (len(places) - 1)
        for j in range(1, len(places)):
            best[j] = min(best[i] + length - places[j] + places[i] + costs[j] for i in range(j) if places[j] - places[i] <= length)
        cuts = packing.best_cuts(np.array(places), np.array(costs), length)
        assert sum(length - b + a + costs[places.index(b)] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_packed_pieces_hold_every_id_once(spark):
    texts = [*ODD, *_random_texts(30)]
    rows = packing.pack_documents(_docs(spark, texts).repartition(3), BPE).toPandas()
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("start")
        ids = [x for part in own.ids for x in part]
        assert ids == encoder(BPE).tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows.offset).all() and rows.groupby("sequence_id")["length"].sum().max() <= 1024


def test_range_coder_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 7000, BLOCK + 300):
        for ids in (r.integers(0, 65536, n), np.zeros(n, int), r.integers(0, 50, n)):
            assert (decompress(compress(ids.astype(np.uint32))) == ids).all()
    text = np.tile(r.integers(0, 65536, 500), 100)
    assert len(compress(text)) < len(text) / 2
    damaged = bytearray(compress(r.integers(0, 9, 3000).astype(np.uint32)))
    damaged[-20] ^= 1  # made up: one flipped bit
    with pytest.raises(ValueError):
        decompress(bytes(damaged))


def test_range_coder_finds_the_id_of_every_place():
    r = np.random.default_rng(2)
    for count in (np.ones(1, int), r.integers(1, 9, 300), r.zipf(1.2, 60000).clip(1, 10**6)):
        model = _Model(len(count))
        model.ends = np.cumsum(count)
        at = np.concatenate([model.ends - 1, model.ends - count, r.integers(0, model.ends[-1], 5000)])
        assert (model.find(at) == np.searchsorted(model.ends, at, side="right")).all()


def test_blocks_of_the_earlier_format_stay_readable():
    stored = "VElEUzIBAAAALAEAAAMAAAACAAAAM57gJgEAAQAAAAAAuFin4g=="
    assert decompress(base64.b64decode(stored)).tolist() == [0, 1, 2] * 100


def test_token_files_round_trip(spark, scratch):
    texts = [*ODD, *_random_texts(20)]
    token_files.write_token_files(_docs(spark, texts), f"{scratch}/ids", BPE)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = encoder(BPE).tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_surrogates_keep_form_and_identity(spark):
    # All private data here is made up.
    texts = ["Ann@x.org and ann@x.org, bob@x.org", "ann@x.org from 10.1.2.3", "Maria Weber met Mr. Weber, +1 (212) 555-0101", "card 4111111111111111", "v2.0 at 5:30"]
    rows = surrogates.replace_private_data(_docs(spark, texts), "key").orderBy("doc_id").collect()
    a, b, c = rows[0].text.replace(",", " and").split(" and ")
    assert a == b != c and rows[1].text.startswith(a + " from ") and [r.n_replaced for r in rows] == [3, 2, 3, 1, 0]
    first, surname = rows[2].text.split()[:2]
    assert first in surrogates.GIVEN["latin_f"].split() and first != "Maria" and f"Mr. {surname}," in rows[2].text
    card = [int(d) for d in rows[3].text.split()[1]]
    assert len(card) == 16 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert rows[4].text == texts[4]
    private = Counter(w for t in texts for w in t.replace(",", "").split() if "@" in w or "555" in w or w.count(".") == 3)
    assert not any(p in r.text for p in private for r in rows)


def test_passwords_without_letters_to_redraw_get_surrogates(spark):
    # All private data here is made up.
    texts = ["Password: ********", "secret: пароль", "secret: пароль!", "иван@x.org", "pwd=......", "Password: ********"]
    rows = surrogates.replace_private_data(_docs(spark, texts), "key").orderBy("doc_id").collect()
    got = [r.text for r in rows]
    assert [r.n_replaced for r in rows] == [1] * 6 and got[0] == got[5] and len(set(got)) == 5
    assert got[0].startswith("Password: ") and got[1].startswith("secret: ") and got[4].startswith("pwd=")
    assert not any(x in t for t in got for x in ("***", "пароль", "иван", "..."))


def test_many_values_of_a_narrow_form_all_get_surrogates(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SAME_LENGTH_ROUNDS", 1)
    monkeypatch.setattr(surrogates, "_same_form", lambda value, *_: value)  # as if no other value of the form were free
    values = spark.createDataFrame([("ssn", "078-05-1120"), ("password", "pwd=abcdef"), ("email", "a@x.org")], "kind string, value string")  # made up
    rows = surrogates.surrogate_table(values, "key").collect()
    assert len({r.surrogate for r in rows} - {r.value for r in rows}) == 3


def test_quoted_secrets_upper_case_keys_and_more_names(spark):
    # All private data here is made up.
    key = "9233A8EC" * 5
    texts = ['password = "hunter22"', f'TOKEN = "{key}"', f"see {key} there", "Jennifer Smith came", "{\"secret\": \"two words, one comma\"}", "pwd='******'"]
    rows = surrogates.replace_private_data(_docs(spark, texts), "key").orderBy("doc_id").collect()
    got = [r.text for r in rows]
    assert [r.n_replaced for r in rows] == [1] * 6
    assert not any(x in t for t in got for x in ("hunter22", key, "Jennifer", "Smith", "two words", "***"))
    assert got[0].startswith('password = "') and got[0].endswith('"') and len(got[0]) == len(texts[0])
    assert set(got[2].split()[1]) <= set("0123456789ABCDEF") and got[4].endswith('"}') and got[5].endswith("'")


def test_reply_trees_and_round_trip(spark):
    rows = [
        (1, 1, None, "user", "hi ### \\h </turn> \\", 0.0), (1, 2, 1, "assistant", "A\n\\\\x", 0.9), (1, 3, 1, "assistant", "B", 0.1),
        (1, 4, 2, "us\ner", "", 0.9), (1, 5, 4, "assistant", None, 1.0), (2, 1, 2, "u", "circle", 0.0), (2, 2, 1, "u", "circle", 0.0),
        (3, 9, 77, None, "orphan", None),
    ]
    messages = spark.createDataFrame(rows, "tree int, id int, parent int, role string, text string, score double")
    out = chat.format_conversations(messages, top=2).withColumn("turns", chat.read_turns(F.col("text"), F.col("loss_mask"))).collect()
    text = {(r[0], r[1]): (r[3] or "", r[4] or "", r[3] == "assistant") for r in rows}
    want = {(1, 5): [1, 2, 4, 5], (1, 3): [1, 3], (3, 9): [9]}
    assert {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in out} == {k: [text[k[0], i] for i in v] for k, v in want.items()}
    assert all(sum(run.length for run in r.loss_mask) == len(r.text) for r in out)
    assert {(r.tree, r.leaf): r["rank"] for r in out} == {(1, 5): 1, (1, 3): 2, (3, 9): 1}


def test_classifiers_on_held_out_rows(spark):
    # Made-up texts: shouted ones are of low quality; those with an insult in them are toxic.
    r = random.Random(8)
    texts = _random_texts(600, seed=8)
    bad, toxic = [r.random() < 0.3 for _ in texts], [r.random() < 0.3 for _ in texts]
    texts = [t.upper().replace(" ", "!! ") if b else t for t, b in zip(texts, bad)]
    texts = [t + " you idiot, stupid moron" if x else t for t, x in zip(texts, toxic)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(not b), int(x)) for i, (b, x) in enumerate(zip(bad, toxic))], "doc_id long, quality int, toxic int")
    good = quality.score_quality(docs, quality.fit_quality(docs, labels))
    rude = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    for scores, truth, threshold in ((good, [not b for b in bad], 0.3), (rude, toxic, 0.5)):
        rows = scores.where(samples.fold("doc_id") == 0).collect()
        assert np.mean([(s.score >= threshold) == truth[s.doc_id] for s in rows]) > 0.95 and all(0 <= s.score <= 1 for s in rows)


def test_names_that_stand_alone_go_too(spark):
    # Invented people and code.
    texts = [
        "Jennifer Smith came. Later Smith's dog left and Jennifer stayed.", "Ask Dr. Smith, not Jennifer.", "token = get_token(request) in version 10.2.3.4",
    ]
    rows = surrogates.replace_private_data(_docs(spark, texts).withColumn("n_replaced", F.lit("own")), "key").orderBy("doc_id").collect()
    first, last = rows[0].text.split()[:2]
    assert rows[0].text == f"{first} {last} came. Later {last}'s dog left and {first} stayed." and {first, last}.isdisjoint({"Jennifer", "Smith"})
    assert rows[1].text == f"Ask Dr. {last}, not Jennifer."
    assert rows[2].text == texts[2] and [r.n_replaced for r in rows] == [1, 1, 0]


def test_given_names_follow_a_keyed_circle(spark):
    names = surrogates.GIVEN["latin_f"].split()
    given = lambda key: {r.v: r.s for r in spark.createDataFrame([(n,) for n in names], "v string").select("v", surrogates._given(F.col("v"), key).alias("s")).collect()}
    one, other = given("one"), given("other")
    assert set(one.values()) == set(names) and all(a != b for a, b in one.items())
    assert sum(one[n] == other[n] for n in names) < 10
    steps = {(names.index(b) - names.index(a)) % len(names) for a, b in one.items()}
    assert len(steps) > len(names) / 3  # a known pair tells nothing of the others


def test_toxicity_without_labels(spark):
    docs = _docs(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, none)
    assert model is None and {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}
    assert toxicity.fit_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")) is None


def test_lines_with_too_many_edits_are_not_compared(spark):
    words = [f"w{i}" for i in range(80)]
    # 8 edits are allowed; one word that comes in again and again counts each time.
    texts = [" ".join(words[: 80 - n] + ["the"] * n) for n in (0, 14, 6)]
    held = lines.line_hashes(_docs(spark, texts), "doc_id", "text").withColumn("at", F.struct("doc_id", "line"))
    ids = {row.full: row.doc_id for row in held.collect()}
    pairs = lines._first_pairs(held.withColumn("hash", F.explode("hashes"))).distinct().collect()
    assert {ids[p.full] for p in pairs if ids[p.earlier] == 0} == {2}


def test_a_worker_holds_one_vocabulary():
    first = weakref.ref(text.vocabulary_of(fertility.PieceCounter, fertility.vocabulary_path()))
    assert encoder(BPE) is encoder(BPE)
    gc.collect()
    assert first() is None
