"""Writers and readers: lossless CSV round trip, per-game folders, typed scans."""

import math

from reviewscope.plans import study
from reviewscope.sources import csv as csvio
from tests.rows import reviews_df

# Made-up review texts covering the awkward cases.
AWKWARD = [
    "",
    " ",
    "  leading and trailing  ",
    'say ""hi"", ok',
    'a "b" c',
    "ends with backslash \\",
    "two\nlines, x, y",
    "bare\rcarriage",
    "crlf\r\ninside",
    "emoji \U0001F600 and combining é",
    "中文 한국어 кириллица",
    "\\N",
    "comma, at, end,",
    None,
]


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_csv_round_trip_is_lossless(spark, scratch):
    rows = [{"review": t, "game": t, "language": t, "steam_china_location": t, "weighted_vote_score": w}
            for t, w in zip(AWKWARD, [0.1, 0.5367120504379272, 1e-7, float("nan"), None] * 3)]
    rows.append({"appid": None, "voted_up": None, "author_steamid": None})
    df = reviews_df(spark, rows)
    csvio.write_csv_lossless(df, f"{scratch}/csv")
    csvio.write_csv_lossless(df, f"{scratch}/csv")  # a rerun replaces the earlier output
    back = csvio.read_csv_lossless(spark, f"{scratch}/csv")
    assert _rows(back) == _rows(df)


def test_default_escape_damages_doubled_quotes(spark, scratch):
    df = reviews_df(spark, [{"review": 'say ""hi"", ok'}])
    csvio.write_csv_lossless(df, f"{scratch}/csv")
    good = csvio.scan_csv_typed(spark, f"{scratch}/csv", multiline=True).first()
    assert good.review == 'say ""hi"", ok' and good.voted_up == 1
    bad = csvio.scan_csv_typed(spark, f"{scratch}/csv", escape="\\", multiline=True).first()
    assert bad.review != good.review


def test_per_game_folders_read_back(spark, scratch):
    rows = [{"appid": a, "review": "x" * n, "voted_up": v} for a in (1, 2) for n in (1, 2, 3) for v in (0, 1, 1)]
    df = reviews_df(spark, rows)
    hist, stats = study.game_length_study(df, [1, 2], f"{scratch}/study")
    back = csvio.scan_game_histograms(spark, f"{scratch}/study/histograms")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in hist.collect())
    s = {r.appid: r for r in stats.collect()}
    assert s[1].review_count == 9 and s[1].min_length == 1 and s[1].max_length == 3


def test_flat_histogram_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/flat")
    with open(f"{scratch}/flat/graphing_data504230.csv", "w") as f:
        f.write("review_length, 0 ,1\n1,10.0,3.0\n2,0.0,7.0\n")
    got = sorted(tuple(r) for r in csvio.scan_game_histograms(spark, f"{scratch}/flat", flat=True).collect())
    assert got == [(504230, 1, 10, 3), (504230, 2, 0, 7)]


def test_file_inventory_of_real_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/a.csv", "wb") as f:
        f.write("h\nx\né\n".encode())
    (r,) = csvio.file_inventory(spark, f"{scratch}/files").collect()
    assert (r.file_name, r.size_bytes, r.line_count) == ("a.csv", 7, 3)


def test_schema_report(spark, scratch):
    df = reviews_df(spark, [{"review": "a"}])
    csvio.write_csv_lossless(df, f"{scratch}/csv")
    rep = csvio.schema_report(csvio.scan_csv_inferred(spark, f"{scratch}/csv")).collect()
    assert [r.column_name for r in rep][:3] == ["recommendationid", "appid", "game"]
    assert rep[0].data_type in ("int", "bigint")


def test_command_line_jobs(spark, scratch, data_root):
    import os

    from reviewscope.plans import cli

    src = os.path.join(data_root, "sf0.001", "reviews.parquet")
    assert cli.main(["combined-report", src, f"{scratch}/combined", "--min-reviews", "20"]) == 0
    assert sorted(os.listdir(f"{scratch}/combined")) == ["negative_reviews.csv", "positive_reviews.csv"]
    assert cli.main(["playtime-report", src, f"{scratch}/boards", "--k", "5", "--min-reviews", "20"]) == 0
    assert spark.read.option("header", "true").csv(f"{scratch}/boards").count() == 10
    assert cli.main(["game-length-study", src, f"{scratch}/study", "--appids", "200060", "1834440"]) == 0
    assert [d for d in sorted(os.listdir(f"{scratch}/study/histograms")) if d.startswith("appid=")] == ["appid=1834440", "appid=200060"]
    assert not spark.sparkContext._jsc.sc().isStopped()


def test_line_options_keep_records_whole(spark, scratch):
    import os

    from reviewscope.schema import REVIEW_COLUMNS

    os.makedirs(f"{scratch}/raw")
    header = ",".join(REVIEW_COLUMNS)
    # Made-up records: one with a bare carriage return, one with a line feed, inside quoted text.
    fields = ["1", "10", '"G"', "5", "1", "1", "100", "0", "30", "0", '"english"', '"a\rb, c"', "1", "1", "1", "0", "0", "0.5", "0", "1", "0", "0", "0", ""]
    rec1 = ",".join(fields)
    fields[0], fields[11] = "2", '"two\nlines"'
    rec2 = ",".join(fields)
    with open(f"{scratch}/raw/part.csv", "w", newline="") as f:
        f.write(header + "\n" + rec1 + "\n" + rec2 + "\n")
    whole = csvio.scan_csv_typed(spark, f"{scratch}/raw", multiline=True, line_sep="\n").orderBy("recommendationid").collect()
    assert [r.review for r in whole] == ["a\rb, c", "two\nlines"]
    assert all(r.voted_up == 1 for r in whole)
    split = csvio.scan_csv_typed(spark, f"{scratch}/raw").collect()
    assert len(split) > 2  # without the options the records break apart


def test_command_line_stream(spark, scratch):
    from reviewscope.plans import cli
    from reviewscope.streaming import jobs

    df = reviews_df(spark, [{"appid": a % 3, "voted_up": a % 2} for a in range(12)])
    df.coalesce(1).write.parquet(f"{scratch}/landing/000")
    args = ["stream-aggregate", f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/ckpt", "--name", "counts_by_game"]
    assert cli.main(args) == 0
    got = {r.appid: r.review_count for r in jobs.read_aggregate(spark, "counts_by_game", f"{scratch}/out").collect()}
    assert got == {0: 4, 1: 4, 2: 4}


def test_command_line_table_jobs(spark, scratch, data_root):
    import os

    from reviewscope.plans import cli, ingest

    base = os.path.join(data_root, "sf0.001")
    assert cli.main(["export-ingest", f"{base}/export_lines.parquet", f"{scratch}/ingest"]) == 0
    assert ingest.read_ingested(spark, f"{scratch}/ingest").count() > 0
    assert cli.main(["latest-versions", f"{base}/reviews.parquet", f"{scratch}/latest"]) == 0
    latest = spark.read.parquet(f"{scratch}/latest")
    assert latest.count() == latest.select("recommendationid").distinct().count()
    assert cli.main(["dataset-profile", f"{base}/reviews.parquet", f"{scratch}/profile"]) == 0
    assert spark.read.parquet(f"{scratch}/profile").filter("is_total").count() == 1
