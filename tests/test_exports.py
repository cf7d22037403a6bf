"""Export record parsing against a plain-Python reading of the same record rules."""

import os
import re

import pandas as pd
import pytest

from reviewscope.schema import REVIEW_FIELDS
from reviewscope.sources import exports

INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def split_fields(line):
    """Fields of one record and whether every quoted field closes properly."""
    rec = line[1:] if line.startswith("﻿") else line
    if rec.endswith("\r"):
        rec = rec[:-1]
    fields, ok, i, n = [], True, 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, closed = i + 1, False
            while j < n:
                if rec[j] == '"':
                    if j + 1 < n and rec[j + 1] == '"':
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                j += 1
            if not closed:
                fields.append(rec[i + 1 :].replace('""', '"'))
                ok = False
                break
            end = rec.find(",", j)
            end = n if end < 0 else end
            if end != j:
                ok = False
                fields.append(rec[i + 1 : end].replace('""', '"'))
            else:
                fields.append(rec[i + 1 : j - 1].replace('""', '"'))
            i = end
        else:
            end = rec.find(",", i)
            end = n if end < 0 else end
            fields.append(rec[i:end])
            i = end
        if i >= n:
            break
        i += 1  # the comma
        if i == n:
            fields.append("")
            break
    return rec, fields, ok


def convert(text, dtype):
    if text is None or text == "":
        return None, True
    if dtype == "string":
        return text, True
    if dtype in LIMITS:
        if INT_RE.fullmatch(text) and -LIMITS[dtype] <= int(text) < LIMITS[dtype]:
            return int(text), True
        return None, False
    if DEC_RE.fullmatch(text):
        return float(text), True
    return None, False


def brute_force(records):
    typed, valid, rejects = [], [], []
    for file_name, line_no, line in records:
        rec, fields, quotes_ok = split_fields(line)
        if rec == "" or fields[0] == "recommendationid":
            continue
        row, numbers_ok = [], True
        for i, (_, t) in enumerate(REVIEW_FIELDS):
            v, good = convert(fields[i] if i < len(fields) else None, t.simpleString())
            row.append(v)
            numbers_ok &= good
        typed.append(tuple(row))
        if not quotes_ok:
            rejects.append((file_name, line_no, "unbalanced_quote"))
        elif len(fields) != len(REVIEW_FIELDS):
            rejects.append((file_name, line_no, "field_count"))
        elif not numbers_ok:
            rejects.append((file_name, line_no, "bad_number"))
        else:
            valid.append((file_name, line_no, *row))
    return typed, valid, rejects


def _norm(rows):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 5))
        return (2, str(v))

    return sorted((tuple(k(v) for v in r) for r in rows))


# Records written for this test; the text is made up.
HAND_RECORDS = [
    ("f.csv", 1, "﻿recommendationid,appid,game"),
    ("f.csv", 2, '1,10,"A ""quoted"", title",5,1,1,100,0,30,0,"english","ends with \\",1,1,1,0,0,0.5,0,1,0,0,0,""'),
    ("f.csv", 3, '2,10,"cut short,5,1'),
    ("f.csv", 4, "3,12abc,x,5,1,1,100,0,30,0,english,ok,1,1,1,0,0,0.5,0,1,0,0,0,"),
    ("f.csv", 5, "4,10,x,5,1,1,100,0,30,0,english,ok,1,1,1,0,0,1e3,0,1,0,0,0,,extra"),
    ("f.csv", 6, ""),
    ("f.csv", 7, "\r"),
    ("f.csv", 8, '5,10,"t",5,1,1,100,0,30,0,"english","two\nlines\rand cr",1,1,1,0,0,NaN,0,1,0,0,0,""\r'),
    ("f.csv", 9, '6,10,"t"x,5,1,1,100,0,30,0,"english","r",1,1,1,0,0,0.1,0,1,0,0,0,""'),
    ("f.csv", 10, "recommendationid,appid"),
    ("f.csv", 11, "7,99999999999,t,5,1,1,100,0,30,0,english, 7,1,1,-1,0,0,.5,0,1,0,0,0,"),
    ("f.csv", 12, '8,10,"ab""",5'),
    ("f.csv", 13, '9,"10\n",x,"5",1,1,"100\n",0,30,0,english,ok,1,1,1,0,0,"0.5\n",0,1,0,0,0,'),
]


def _check(spark, records):
    df = spark.createDataFrame(pd.DataFrame(records, columns=["file_name", "line_no", "line"]))
    typed, valid, rejects = brute_force(records)
    assert _norm(exports.scan_records_typed(df).collect()) == _norm(typed)
    classified = exports.classify_records(df)
    got_valid = exports.valid_records(classified).select("file_name", "line_no", *[n for n, _ in REVIEW_FIELDS])
    assert _norm(got_valid.collect()) == _norm(valid)
    got_rej = exports.rejected_records(classified).select("file_name", "line_no", "reason")
    assert _norm(got_rej.collect()) == _norm(rejects)


def test_hand_written_records(spark):
    _check(spark, HAND_RECORDS)
    typed, valid, rejects = brute_force(HAND_RECORDS)
    assert {r[2] for r in rejects} == {"unbalanced_quote", "field_count", "bad_number"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder, "export_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no export records")
    pdf = pd.read_parquet(path)
    records = list(zip(pdf.file_name, pdf.line_no, pdf.line))
    _check(spark, records)


def test_audit_and_profile(spark):
    df = spark.createDataFrame(pd.DataFrame(HAND_RECORDS, columns=["file_name", "line_no", "line"]))
    votes = {r["voted_up"]: r["review_count"] for r in exports.audit_vote_values(df).collect()}
    assert votes["1"] == 6 and votes["-1"] == 1 and None in votes
    prof = {(r["language"], r["is_total"]): r for r in exports.export_profile(df).collect()}
    total = prof[(None, True)]
    assert total["review_count"] == 9
    assert total["review_count"] == sum(r["review_count"] for k, r in prof.items() if not k[1])
    assert total["total_minutes"] == sum(r["total_minutes"] for k, r in prof.items() if not k[1])


def test_file_inventory(spark):
    recs = [("a.csv", 1, "h"), ("a.csv", 2, "x\ny"), ("a.csv", 3, "é"), ("b.csv", 1, "")]
    df = spark.createDataFrame(pd.DataFrame(recs, columns=["file_name", "line_no", "line"]))
    got = {r["file_name"]: tuple(r)[1:] for r in exports.export_file_inventory(df).collect()}
    assert got == {"a.csv": (2 + 4 + 3, 4, 3), "b.csv": (1, 1, 1)}


def _profile_brute_force(records):
    from collections import Counter, defaultdict

    def num(t):
        return int(t) if t and INT_RE.fullmatch(t) else 0

    groups = defaultdict(lambda: [0, set(), 0, 0])
    for _, _, line in records:
        rec, fields, _ = split_fields(line)
        if rec == "" or fields[0] == "recommendationid":
            continue
        f = fields + [""] * (24 - len(fields))
        lang = f[10] or None
        for key in ((lang, False), (None, True)):
            g = groups[key]
            g[0] += 1
            if f[3]:
                g[1].add(f[3])
            g[2] += num(f[6])
            g[3] += num(f[7])
    votes = Counter()
    for _, _, line in records:
        rec, fields, _ = split_fields(line)
        if rec == "" or fields[0] == "recommendationid":
            continue
        votes[(fields[14] if len(fields) > 14 else "") or None] += 1
    return {k: (g[0], len(g[1]), g[2], g[3]) for k, g in groups.items()}, votes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_and_profile_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder, "export_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no export records")
    pdf = pd.read_parquet(path)
    records = list(zip(pdf.file_name, pdf.line_no, pdf.line))
    expect, votes = _profile_brute_force(records)
    df = spark.read.parquet(path)
    got = {
        (r.language, r.is_total): (r.review_count, r.unique_authors, r.total_minutes, r.recent_minutes)
        for r in exports.export_profile(df).collect()
    }
    assert got == expect
    top = sorted(votes.items(), key=lambda kv: (-kv[1], (kv[0] is not None, kv[0] or "")))[:25]
    assert [(r.voted_up, r.review_count) for r in exports.audit_vote_values(df).collect()] == top
