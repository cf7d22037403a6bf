"""Round trip: fields written as an RFC 4180 record split back into the same fields."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewscope.sources import exports

FIELD = st.text(alphabet=list('ab ,"\n\ré😀') + ["é"], max_size=12)
RECORD = st.lists(st.tuples(FIELD, st.booleans()), min_size=1, max_size=8)


def encode(fields):
    out = []
    for text, force_quotes in fields:
        special = any(ch in text for ch in ',"\n\r') or text.startswith('"')
        out.append('"' + text.replace('"', '""') + '"' if (force_quotes or special) else text)
    return ",".join(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_split_recovers_fields(spark, records):
    lines = [encode(r) for r in records]
    pdf = pd.DataFrame({"file_name": "f.csv", "line_no": range(1, len(lines) + 1), "line": lines})
    got = exports.parse_records(spark.createDataFrame(pdf)).orderBy("line_no").collect()
    for row, fields in zip(got, records):
        expect = [t for t, _ in fields]
        if row._blank:  # a single empty unquoted field is a blank record
            assert expect == [""]
            continue
        assert list(row._values) == expect
        assert row._n_fields == len(expect)
        assert not row._bad_quote


TEXT = st.one_of(st.none(), st.text(alphabet=list(' a,"\n\r\\é😀\t') + ["́"], max_size=15))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=30))
def test_lossless_csv_round_trip(spark, pairs):
    import tempfile

    from reviewscope.sources import csv as csvio
    from tests.rows import reviews_df

    df = reviews_df(spark, [{"review": r, "game": g, "recommendationid": i} for i, (r, g) in enumerate(pairs)])
    path = tempfile.mkdtemp(prefix="rt-", dir="/tmp") + "/csv"
    csvio.write_csv_lossless(df, path)
    back = csvio.read_csv_lossless(spark, path)
    got = sorted((r.recommendationid, r.review, r.game) for r in back.collect())
    assert got == sorted((i, r, g) for i, (r, g) in enumerate(pairs))
