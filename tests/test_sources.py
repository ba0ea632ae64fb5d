import csv
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from couchvote.plans import exploration, groups, ingestion, ingestion_sql
from couchvote.runtime import create_literal_df
from couchvote.sources import csv_files
from couchvote.sources.deliveries import IngestionTables, parse_lines
from couchvote.sources.inputs import SCHEMAS, Inputs
from couchvote.sources.stored import KeyedTable, StoredTable
from tests.awkward_data import RATING_LINES, TITLES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    write_table,
)

KEY_VALUE_SCHEMA = "key bigint, value bigint"


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    inputs = Inputs(spark, small_dir)
    inputs.candidates().explain("formatted")
    assert "ReadSchema: struct<movie_id:bigint>" in capsys.readouterr().out
    exploration.group_rating_history(spark, small_dir, group_ids=[9]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(rating,0.5)" in plan and "EqualTo(group_id,9)" in plan
    assert "rated_at" not in plan and "genres" not in plan


def test_ratings_round_trip_through_csv(spark, awkward_dir, tmp_path):
    ratings_df = Inputs(spark, awkward_dir).table("ratings")
    csv_files.write_csv(ratings_df, f"{tmp_path}/ratings.csv", csv_files.RATINGS)
    assert_same_rows(Inputs(spark, tmp_path).table("ratings"), ratings_df)


def test_titles_round_trip_through_csv(spark, tmp_path):
    titles = [
        *TITLES,
        "two\nlines",
        "return\rin it",
        '"',
        '""',
        '\\"',
        "null",
        "\t",
        "x" * 9000,
    ]
    rows = [(movie, title, title) for movie, title in enumerate(titles)]
    movies_df = create_literal_df(spark, rows, SCHEMAS["movies"])
    csv_files.write_csv(movies_df, f"{tmp_path}/movies.csv", csv_files.MOVIES)
    assert_same_rows(Inputs(spark, tmp_path).table("movies"), rows)


def test_reads_csv_files_from_external_tools(spark, tmp_path):
    (tmp_path / "user_groups.csv").write_bytes(b"userId,groupId\r\n7,0\r\n3,0\r\n")
    catalog = '\ufeffmovieId,title,genres\r\n1,"A ""B"", The (1999)",Drama\r\n'
    (tmp_path / "movies.csv").write_bytes(catalog.encode())
    inputs = Inputs(spark, tmp_path)
    assert_same_rows(inputs.members(), [(7, 0, 0), (3, 0, 0)])
    assert_same_rows(inputs.table("movies"), [(1, 'A "B", The (1999)', "Drama")])
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        inputs.table("ratings")


def test_uses_per_file_headers_and_reports_rejected_lines(
    spark, tmp_path, caplog, any_layout
):
    # The errors in these lines are synthetic.
    files = {
        "votes/a.csv": "\ufeffrating,movieId,userId\r\n4.5,10,7\r\n4.5,10,7\r\n9,10,7\r\n4,10\r\n",
        "votes/b.csv": 'userId,note,"timestamp",movieId,rating\n"3","a, ""b""",99,11,2\n8,,,11,2\n',
        "clubs.txt": "groupId,userId\n0,7\n0,2.0\nx,4\n2,3\n1,3\n",
    }
    (tmp_path / "votes").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    paths = {"ratings": [f"{tmp_path}/votes"], "mapping": [f"{tmp_path}/clubs.txt"]}
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30"}):
        loaded_df = ingestion.load_training_input(
            spark, str(tmp_path), str(tmp_path), **paths
        )
        assert_same_rows(loaded_df, [*[(0, 7, 10, 4.5, None)] * 2, (1, 3, 11, 2.0, 99)])
    reasons = {
        "9,10,7": "off_scale",
        "4,10": "wrong_field_count",
        "8,,,11,2": "ungrouped_user",
        "0,2.0": "bad_user_id",
        "x,4": "bad_group_id",
        "2,3": "user_mapped_twice",
    }
    rejected_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_same_rows(rejected_df.select("line_text", "reason"), reasons.items())
    assert "'user_mapped_twice': 1" in caplog.text


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,movieId,stars\n1,2,3\n")
    with pytest.raises(ValueError, match="ratings.csv must name rating"):
        Inputs(spark, tmp_path).table("ratings")


def test_written_mapping_overrides_existing_parquet_mapping(spark, tmp_path):
    write_table(tmp_path, "ratings", [(user, 1, 3.0, 0) for user in range(6)])
    write_table(tmp_path, "rating_updates", [])
    write_table(tmp_path, "user_groups", [(0, 0, 0), (1, 0, 1)])
    data_dir = str(tmp_path)
    extended_mapping = groups.place_ungrouped_users(
        spark, data_dir, data_dir, group_size=2
    ).collect()
    groups.place_ungrouped_users(spark, data_dir, data_dir, group_size=4)
    assert_same_rows(
        Inputs(spark, data_dir).members(), [row[:3] for row in extended_mapping]
    )
    groups.assign_users_to_groups(spark, data_dir, data_dir, group_size=6)
    assert Inputs(spark, data_dir).groups().count() == 1


@pytest.mark.parametrize(
    "job, kind, line, reason",
    [
        (ingestion.merge_catalog_csv, "movies", "1,,Drama", "bad_title"),
        (ingestion.merge_mapping_csv, "mapping", "1,x", "bad_group_id"),
    ],
)
def test_invalid_catalog_and_mapping_lines_are_quarantined(
    spark, tmp_path, job, kind, line, reason
):
    write_table(tmp_path, "csv_lines", [(5, "a.csv", kind, 2, line)])
    for name in ("movies", "user_groups"):
        write_table(tmp_path, name, [])
    assert job(spark, str(tmp_path), f"{tmp_path}/output").collect() == []
    rejected_df = StoredTable(spark, f"{tmp_path}/output/quarantine").read()
    assert_same_rows(rejected_df, [(5, "a.csv", 2, line, reason)])


def test_parser_matches_strict_reference_on_fuzzed_catalog_lines(spark):
    # Generate synthetic lines from random characters that are hard to parse in CSV.
    rng = random.Random(4)
    alphabet = ['"', '"', '""', *",\\ \t\ra#\0\ufeff\uffff\u2028\u00e9"]

    def generate_field() -> str:
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        return rng.choice([text, f'"{text}"', '"' + text.replace('"', '""') + '"'])

    lines = [f"{i},{generate_field()},{generate_field()}" for i in range(6000)]
    lines.append('1,"' + 'long ""quoted"", ' * 5000 + '",')
    expected = []
    for line in lines:
        match = re.fullmatch(
            r"(\d+)" + r',("(?:[^"]|"")*"|[^",]*)' * 2, line.removesuffix("\r")
        )
        if match:
            movie, title, genres = (
                text[1:-1].replace('""', '"') if text.startswith('"') else text
                for text in match.groups()
            )
            expected += [(int(movie), title, genres or None)] if title else []
    rows = [(i, "movies.csv", "movies", i + 2, line) for i, line in enumerate(lines)]
    parsed_df = parse_lines(
        create_literal_df(spark, rows, SCHEMAS["csv_lines"]), csv_files.MOVIES
    )
    assert_same_rows(
        parsed_df.filter("reason IS NULL").select(csv_files.MOVIES.names), expected
    )


def test_every_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    lines = [
        (line_no, "a.csv", "ratings", line_no, text)
        for line_no, text in enumerate(RATING_LINES, 1)
    ]
    output_dir = str(tmp_path / "output")
    for part, batch in (("first", lines[:12]), ("second", lines[12:]), ("none", [])):
        write_table(tmp_path, "csv_lines", batch, part)
        accepted_df = ingestion.ingest_ratings_csv(spark, str(tmp_path), output_dir)
    assert_matches_sql(accepted_df, tmp_path, ingestion_sql.ACCEPTED_RATINGS)

    rejected_rows = (
        IngestionTables(spark, output_dir, csv_files.RATINGS)
        .quarantine.read()
        .collect()
    )
    assert accepted_df.count() + len(rejected_rows) == len(lines) - 1
    reasons = {row.line_text: row.reason for row in rejected_rows}
    assert reasons.items() >= {
        (None, "empty_line"),
        ('1,"100,4.5,17', "broken_quoting"),
        ("1,100,4.5", "wrong_field_count"),
        ("12.0,100,4.5,17", "bad_user_id"),
        ("1,100,5.5,17", "bad_rating"),
        ("1,100,4.5,soon", "bad_rated_at"),
    }


def test_catalog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        merged_df = ingestion.merge_catalog_csv(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, ingestion_sql.MERGED_CATALOG)


def test_merged_mapping_is_written_with_header(spark, awkward_dir, tmp_path):
    merged_df = ingestion.merge_mapping_csv(spark, awkward_dir, str(tmp_path))
    written_rows = []
    for file in (tmp_path / "user_groups.csv").glob("*/part-*.csv"):
        header, *records = csv.reader(file.read_text().splitlines())
        assert header == ["userId", "groupId"]
        written_rows += [map(int, record) for record in records]
    assert_same_rows(merged_df.select("user_id", "group_id"), written_rows)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(2), "first")
    with pytest.raises(Exception, match="disk full"):
        table.add(
            spark.range(9).filter(F.raise_error("disk full").isNull()), "second-try"
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    for _ in range(2):
        table.add(spark.range(5, 6), "second-try")
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_table_can_be_overwritten_with_its_own_rows(spark, tmp_path):
    unrelated_file = Path(tmp_path, "notes.txt")
    unrelated_file.write_text("not part of the table")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(4))
    table.replace(table.read().filter("id > 1"))
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(2,), (3,)])
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(unrelated_file)).replace(spark.range(1))
    assert unrelated_file.read_text() == "not part of the table"


def test_labels_must_be_filename_safe(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).add(spark.range(1), "../elsewhere")


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_revisions=2)
    for batch_id in (1, 2, 3, 4, 1):
        table.add(
            create_literal_df(spark, [(0, -batch_id), (batch_id, 0)], KEY_VALUE_SCHEMA),
            f"batch{batch_id}",
        )
    assert_same_rows(table.read(), [(0, -4), (1, 0), (2, 0), (3, 0), (4, 0)])
    assert_same_rows(table.read(spark.range(2).toDF("key")), [(0, -4), (1, 0)])


def test_small_upserts_are_merged_without_rewriting_the_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_revisions=2, cluster_by="key")
    table.add(
        create_literal_df(spark, [(key, 0) for key in range(50)], KEY_VALUE_SCHEMA)
    )
    for batch_id in (1, 2, 3):
        table.add(
            create_literal_df(
                spark, [(0, batch_id), (batch_id, batch_id)], KEY_VALUE_SCHEMA
            )
        )
    latest = table.folder.latest()
    assert (latest.label, spark.read.parquet(latest.path).count()) == ("merged", 4)
    assert_same_rows(
        table.read(), [(0, 3), *((key, key * (key < 4)) for key in range(1, 50))]
    )


def test_precedence_columns_override_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], precedence=["value"])
    table.add(create_literal_df(spark, [(1, 9), (2, None), (3, 0)], KEY_VALUE_SCHEMA))
    table.add(create_literal_df(spark, [(1, 5), (2, -1), (3, None)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, 9), (2, -1), (3, 0)])


def test_joins_ratings_to_groups_without_sorting(spark, tmp_path, capsys):
    (tmp_path / "ratings.csv").write_text("rating,movieId,userId\n4.0,7,1\n3.0,7,2\n")
    (tmp_path / "user_groups.csv").write_text("groupId,userId\n5,1\n")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loaded_df = ingestion.load_training_input(spark, str(tmp_path))
        loaded_df.explain()
        assert_same_rows(loaded_df, [(5, 1, 7, 4.0, None)])
    assert "Sort" not in capsys.readouterr().out
