"""Tests for the subscription diff reported before and after a config change is applied."""

from tapeworks.plans.recording.jobs import preview_config_change
from tapeworks.streaming.editions import SubscriptionHistory
from tests.support.compare import assert_same_rows
from tests.support.tables import at, capability, config, frame, write_tables
from tests.test_editions import edition

CHANGE_COLUMNS = [
    "feed_type",
    "mode",
    "change",
    "edited_settings",
    "old_config_id",
    "new_config_id",
]


def test_preview_matches_history_after_change_is_applied(spark, tmp_path):
    history = SubscriptionHistory(spark, str(tmp_path))
    history.adopt(
        *edition(spark, config(1, ["book raw", "ticks raw", "trades raw"])), None
    )
    moved = config(
        2, ["book raw", "book normalized"], db_location="new", buffer_capacity=10
    )
    no_op = config(3, ["ticks raw"])
    invalid = config(4, ["trades raw"], r2_upload_schedule="dayly")
    new_edition = edition(spark, moved, no_op, invalid)

    preview = history.preview(*new_edition, None).toArrow()
    expected = [
        ("book", "raw", "edited", "db_location,threshold", 1, 2, 800, 8),
        ("book", "normalized", "added", "", None, 2, None, 8),
        ("trades", "raw", "dropped", "", 1, None, 800, None),
    ]
    assert_same_rows(
        preview.select([*CHANGE_COLUMNS, "old_threshold", "new_threshold"]), expected
    )
    assert history.adopt(*new_edition, at(100)) == 1
    assert_same_rows(history.changes().filter("edition > 0").drop("edition"), preview)
    assert_same_rows(
        history.changes().filter("edition = 0").select("change"), [("added",)] * 3
    )
    assert history.preview(*new_edition, at(100)).isEmpty()
    assert_same_rows(history.preview(*new_edition, at(99.999999)), preview)


def test_preview_job_counts_affected_messages_without_writing(spark, tmp_path):
    frames = [frame(seq, "a") for seq in (1, 2, 2, 3)] + [frame(4, None)]
    configs = [config(2, ["book raw", "ticks raw"], r2_bucket="warm")]
    output = tmp_path / "output"
    tables = {"frames": frames, "feed_configs": configs, "capabilities": [capability()]}
    job_args = spark, write_tables(tmp_path, **tables), str(output)
    initial_changes = preview_config_change(*job_args).select(
        "feed_type", "change", "n_messages"
    )
    assert_same_rows(initial_changes, [("book", "added", 3), ("ticks", "added", 0)])

    history = SubscriptionHistory(spark, str(output))
    for feeds in (["orders raw"], ["book raw"]):
        history.adopt(*edition(spark, config(1, feeds)), None)
    existing_paths = set(output.rglob("*"))
    changes = preview_config_change(*job_args, since=at(2)).select(
        *CHANGE_COLUMNS, "n_messages"
    )
    edited_row = ("book", "raw", "edited", "bucket", 1, 2, 2)
    assert_same_rows(changes, [edited_row, ("ticks", "raw", "added", "", None, 2, 0)])
    assert set(output.rglob("*")) == existing_paths
