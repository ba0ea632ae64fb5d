"""Test that streaming and batch results match regardless of micro-batching, row order or replays."""

import random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from couchvote.plans import streams, streams_sql
from couchvote.serving.recommender import create_recommender
from couchvote.sources.inputs import Inputs
from couchvote.streaming.job import StreamJob
from couchvote.streaming.lists import GroupRequestHandler
from couchvote.streaming.ratings import MovieAlerts
from tests.awkward_data import make_edge_case_tables
from tests.helpers import Stopped, assert_matches_sql, assert_same_rows, write_table

STREAMS = {
    streams.stream_ingest_ratings_csv: ("csv_lines", streams_sql.LOAD_REPORT),
    streams.stream_latest_ratings: ("rating_updates", streams_sql.LATEST_RATINGS),
    streams.stream_group_profiles: (
        "rating_updates",
        streams_sql.DEDUPLICATED_PROFILES,
    ),
    streams.stream_relevant_movie_alerts: ("ratings", streams_sql.MOVIE_ALERTS),
    streams.stream_daily_model_error: ("rating_updates", streams_sql.DAILY_MODEL_ERROR),
    streams.stream_group_top_lists: (
        "member_predictions",
        streams_sql.RUNNING_TOP_LISTS,
    ),
    streams.stream_group_requests: ("rec_requests", streams_sql.GROUP_REQUEST_ANSWERS),
}


def stop_before_batch_commit():
    """Patch StreamJob to fail after writing a micro-batch but before Spark commits it."""
    original_on_batch = StreamJob._on_batch

    def write_batch_then_fail(job, batch_df, batch_id):
        original_on_batch(job, batch_df, batch_id)
        raise Stopped

    return patch.object(StreamJob, "_on_batch", write_batch_then_fail)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, job):
    source_table, expected_sql = STREAMS[job]
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "output")
    rows = tables.pop(source_table)
    random.Random(0).shuffle(rows)
    for name, static_rows in tables.items():
        write_table(tmp_path, name, static_rows)

    write_table(tmp_path, source_table, rows[: len(rows) // 2], "early")
    with stop_before_batch_commit(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, str(tmp_path), output_dir)
    write_table(tmp_path, source_table, rows[len(rows) // 2 :], "late")
    assert_matches_sql(job(spark, str(tmp_path), output_dir), tmp_path, expected_sql)


def test_emits_alert_when_second_member_likes_movie(spark, tmp_path):
    write_table(tmp_path, "user_groups", [(1, 0, 0), (2, 0, 1), (3, 0, 2)])
    write_table(
        tmp_path, "ratings", [(1, 7, 5.0, 1), (1, 7, 4.0, 2), (2, 7, 2.5, 3)], "first"
    )
    inputs = Inputs(spark, tmp_path)
    job = MovieAlerts(spark, str(tmp_path / "output"), inputs.members())
    assert job.catch_up(inputs.stream("ratings")).isEmpty()
    for user in (2, 3):
        write_table(tmp_path, "ratings", [(user, 7, 3.0, None)], f"user{user}")
        assert_same_rows(job.catch_up(inputs.stream("ratings")), [(0, 7)])


def test_rejected_group_requests_are_reported_once(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    recommender = create_recommender(inputs.model("group"), inputs.candidates())
    handler = GroupRequestHandler(
        spark, str(tmp_path), recommender, inputs.table("movies")
    )
    handler.catch_up(inputs.stream("rec_requests"))
    expected = {
        (request_id, "missing_group" if group is None else "bad_list_length")
        for request_id, _, model, group, _, _, n_items in make_edge_case_tables()[
            "rec_requests"
        ]
        if model == "group" and (group is None or (n_items or 0) < 1)
    }
    assert_same_rows(handler.refused().select("request_id", "reason"), expected)


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "csv_lines.parquet").mkdir()
    report_df = streams.stream_ingest_ratings_csv(spark, str(tmp_path))
    assert report_df.columns == ["file_name", "n_accepted", "n_rejected", "mean_rating"]
    assert report_df.isEmpty()
