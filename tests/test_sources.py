import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from quarry.plans.ingest import ingest_reviews_csv, ingest_station_layouts
from quarry.sources.sinks import write_single_text_file, write_text
from quarry.sources.text import read_lines, read_reviews_csv
from tests.helpers import bag, frame


def test_reviews_csv_keeps_commas_quotes_line_breaks_and_empty_strings(spark, scratch):
    # Made-up review export for the test, with awkward quoting.
    text = (
        'Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,'
        'Score,Time,Summary,Text\n'
        '1,B1,A1,"Smith, J.",1,2,5,1300000000,"Great, really","He said ""wow"", twice"\n'
        '2,B2,A2,"",0,0,,1300000001,,"line one\nline two"\n'
        '3,B3,A3,plain,0,1,3,1300000002,ok,"<br />tag, here"\n')
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    df = read_reviews_csv(spark, path)
    assert df.columns == ["id", "product_id", "user_id", "profile_name", "helpfulness_numerator",
                          "helpfulness_denominator", "score", "review_time", "summary", "text"]
    got = {r["id"]: r for r in df.collect()}
    assert got[1]["profile_name"] == "Smith, J."
    assert got[1]["text"] == 'He said "wow", twice'
    assert got[2]["profile_name"] == ""
    assert got[2]["summary"] is None and got[2]["score"] is None
    assert got[2]["text"] == "line one\nline two"
    table = ingest_reviews_csv(spark, path, os.path.join(scratch, "table"))
    assert table.count() == 3


def test_station_layouts_normalise_to_one_schema(spark, scratch):
    a = os.path.join(scratch, "a.csv")
    b = os.path.join(scratch, "b.tsv")
    c = os.path.join(scratch, "c.csv")
    with open(a, "w") as handle:
        handle.write("7,2025-03-03,14,35,3,\n")
    with open(b, "w") as handle:
        handle.write("station\ttimestamp\tused_slots\tfree_slots\n7\t2025-03-03 14:35:09\t3\t0\n")
    with open(c, "w") as handle:
        handle.write("7,0,3,2025-03-03 14:35:09.123456\n")
    df = ingest_station_layouts(spark, os.path.join(scratch, "t"), a, b, c)
    assert bag(df) == sorted([
        ("a", 7, dt.datetime(2025, 3, 3, 14, 35), 3, None),
        ("b", 7, dt.datetime(2025, 3, 3, 14, 35, 9), 3, 0),
        ("c", 7, dt.datetime(2025, 3, 3, 14, 35, 9, 123456), 3, 0),
    ], key=repr)


def test_text_sinks(spark, scratch):
    df = spark.createDataFrame([(i, [f"d{i}", "e"]) for i in range(20)], "n int, xs array<string>")
    write_text(df.repartition(4), os.path.join(scratch, "many"))
    lines = read_lines(spark, os.path.join(scratch, "many"))
    assert lines.where(F.col("line") == "3,[d3 e]").count() == 1
    write_single_text_file(df.repartition(4), os.path.join(scratch, "one"))
    assert len(glob.glob(os.path.join(scratch, "one", "part-*"))) == 1


def test_declared_table_schema_is_used(spark):
    df = frame(spark, "word_frequencies", [("a", 1), ("b", None)])
    assert df.dtypes == [("word", "string"), ("freq", "bigint")]


def test_inferred_schema_reader(spark, scratch):
    from quarry.sources.text import read_inferred
    path = os.path.join(scratch, "register.tsv")
    with open(path, "w") as handle:
        handle.write("station\ttimestamp\tused_slots\tfree_slots\n"
                     "1\t2025-03-03 14:35:00\t3\t0\n2\t2025-03-03 14:40:00\t1\t5\n")
    df = read_inferred(spark, path, sep="\t")
    assert dict(df.dtypes) == {"station": "int", "timestamp": "timestamp",
                               "used_slots": "int", "free_slots": "int"}


def test_console_sink_runs_each_batch(spark, scratch):
    from quarry.streaming.runner import run_console
    from quarry.streaming.sources import stream_lines
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as handle:
        handle.write("first line\nsecond line\n")
    query = run_console(stream_lines(spark, folder), num_rows=10)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_csv_export_round_trip(spark, scratch, tiny_tables):
    from quarry.plans import stations as S
    from quarry.sources.tables import read_table
    result = S.critical_timeslots(read_table(spark, tiny_tables, "station_status"),
                                  read_table(spark, tiny_tables, "stations"))
    path = os.path.join(scratch, "ct")
    S.write_critical_timeslots(result, path)
    back = (spark.read.schema(result.schema).option("header", True).option("escape", '"')
            .csv(path))
    assert bag(back) == bag(result)
    first_line = open(sorted(glob.glob(os.path.join(path, "part-*")))[0]).readline().strip()
    assert first_line == "station,dayofweek,hour,longitude,latitude,criticality"


def test_question_lines_round_trip(spark, scratch):
    from quarry.plans import forum as Q
    # Made-up forum posts for the test, with awkward text.
    posts = frame(spark, "forum_posts", [
        ("Q1", "question", None, None, 'a "quoted", comma\nand a line break'),
        ("A1", "answer", "Q1", None, "ñ, ü and ß"),
        ("A2", "answer", "Q7", None, None)])
    result = Q.questions_with_answers(posts)
    path = os.path.join(scratch, "qa")
    Q.write_questions_with_answers(result, path)
    back = read_lines(spark, path).select(F.from_json("line", result.schema).alias("r")) \
        .select("r.*")
    assert bag(back) == bag(result)


def test_sorted_text_output_stays_in_order_across_part_files(spark, scratch):
    import datetime as dt

    from quarry.plans import sensors as S
    rows_ = [(f"s{i:03d}", dt.date(2024, 1, 1 + d), 60.0 + i)
             for i in range(200) for d in range(i % 7 + 1)]
    readings = frame(spark, "pm10_readings", rows_).repartition(8)
    ranking = S.exceedance_ranking(readings)
    path = os.path.join(scratch, "ranking")
    S.write_exceedance_ranking(ranking, path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines += [line.rstrip("\n") for line in handle]
    assert lines == [f"{sensor},{n}" for sensor, n in (tuple(r) for r in ranking.collect())]
    counts = [int(line.split(",")[1]) for line in lines]
    assert counts == sorted(counts, reverse=True) and len(lines) == 200


def test_csv_keeps_blanks_around_texts(spark, scratch):
    from quarry.sources.sinks import write_csv
    path = os.path.join(scratch, "blanks")
    write_csv(spark.createDataFrame([("  padded ", 1), ("plain", 2)], "text string, n int"), path)
    read = spark.read.option("header", True).csv(path)
    assert sorted(r["text"] for r in read.collect()) == ["  padded ", "plain"]
