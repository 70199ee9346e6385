"""Test extraction runs against a sequential reference implementation. All model replies are synthetic."""

import json
import uuid
from collections import Counter
from functools import partial

import pytest

from jobloom.operators.inference import LiveModel
from jobloom.plans import DEFAULT_RUN_TIME, extraction
from jobloom.plans.full import PHASES, PhaseFailed, full_run
from jobloom.sources.schemas import (
    DEAD_LETTERS,
    MODEL_REPLIES,
    POSTINGS,
    RECORDS,
    ROLE_NAMES,
    STORED_TABLES,
)
from jobloom.sources.snapshots import list_snapshots, open_snapshot
from jobloom.sources.store import Store
from tests.support import plain_jobs
from tests.support.awkward_board import ROLES
from tests.support.duck import run_statement
from tests.support.tables import (
    answer,
    assert_rows_equal,
    at,
    column,
    collect_as_dicts,
    load,
    make_posting,
    record,
    write_tables,
)


def load_stored_tables(input_dir: str) -> list[list[dict]]:
    return [load(input_dir, table) for table in STORED_TABLES]


def run_reference_extraction(
    input_dir: str, tables: list[list[dict]]
) -> tuple[list[dict], list[list[dict]]]:
    outcomes = plain_jobs.extract(input_dir, *tables[:2])
    return outcomes, plain_jobs.apply_outcomes(outcomes, *tables, DEFAULT_RUN_TIME)


def assert_tables_equal(store: Store, expected: list[list[dict]]) -> None:
    for table, rows in zip(STORED_TABLES, expected, strict=True):
        assert_rows_equal(store.read(table), rows)


class FailingModel:
    def replies(self, candidates, postings):
        raise ConnectionError("The model is down.")


def test_outcomes_and_tables_match_reference(spark, data_dir, store_dir):
    outcomes, tables = run_reference_extraction(data_dir, load_stored_tables(data_dir))
    assert {row["outcome"] for row in outcomes} == {
        "skipped",
        "copied",
        "inferred",
        "failed",
    }
    assert_rows_equal(extraction.extract_insights(spark, data_dir, store_dir), outcomes)

    rerun_df = extraction.extract_insights(spark, data_dir, store_dir, now=at(0))
    assert_rows_equal(
        rerun_df, [row for row in outcomes if row["outcome"] == "skipped"]
    )
    assert_tables_equal(Store(spark, data_dir, store_dir), tables)

    counts = Counter(row["outcome"] for row in outcomes)
    final_counts = counts["skipped"], len(tables[1]), len(tables[2])
    metrics = (
        counts["inferred"] + counts["copied"],
        counts["copied"],
        counts["failed"],
        counts["skipped"],
    )
    assert sorted(
        extraction.extraction_run_history(spark, data_dir, store_dir).collect()
    ) == [
        (
            1,
            "extract_insights",
            counts.total(),
            *metrics,
            counts["inferred"] + counts["failed"],
            *final_counts,
        ),
        (
            2,
            "extract_insights",
            counts["skipped"],
            0,
            0,
            0,
            counts["skipped"],
            0,
            *final_counts,
        ),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_repeated_single_batch_runs_match_reference(spark, awkward_dir, store_dir):
    outcomes, tables = run_reference_extraction(
        awkward_dir, load_stored_tables(awkward_dir)
    )
    for remaining in range(
        sum(row["outcome"] != "skipped" for row in outcomes), 0, -30
    ):
        outcomes_df = extraction.extract_insights(
            spark, awkward_dir, store_dir, batch_size=30, max_batches=1
        )
        assert outcomes_df.filter("outcome != 'skipped'").count() == min(remaining, 30)
    assert_tables_equal(Store(spark, awkward_dir, store_dir), tables)


def test_multi_batch_run_is_logged_once(spark, awkward_dir, store_dir):
    outcomes, tables = run_reference_extraction(
        awkward_dir, load_stored_tables(awkward_dir)
    )
    assert_rows_equal(
        extraction.extract_insights(spark, awkward_dir, store_dir, batch_size=50),
        outcomes,
    )
    store = Store(spark, awkward_dir, store_dir)
    assert_tables_equal(store, tables)
    (run,) = store.read(extraction.RUN_LOG).collect()
    assert store.version > 2 and run.processed == len(outcomes)
    assert (run.records_after, run.dead_letters_after) == (
        len(tables[1]),
        len(tables[2]),
    )


def test_resumed_run_matches_uninterrupted_run(spark, sample_dir, store_dir):
    postings, records, dead_letters = run_reference_extraction(
        sample_dir, load_stored_tables(sample_dir)
    )[1]
    records_by_id = {row["id"]: row for row in records}
    dead_letter_ids = {row["id"] for row in dead_letters}
    expected = [
        {**records_by_id.get(row["id"], {}), **row}
        | {
            "has_record": row["id"] in records_by_id,
            "has_dead_letter": row["id"] in dead_letter_ids,
        }
        for row in postings
    ]
    assert_rows_equal(
        extraction.resume_extraction(spark, sample_dir, store_dir), expected
    )
    pending_count = sum(
        row["extraction_status"] == "pending" for row in load(sample_dir, POSTINGS)
    )
    history_df = extraction.extraction_run_history(spark, sample_dir, store_dir)
    assert column(history_df, "processed", key="run_no")[1] == (pending_count + 1) // 2


def test_run_summary_counts_outcomes(spark, data_dir):
    counts = Counter(
        row["outcome"]
        for row in run_reference_extraction(data_dir, load_stored_tables(data_dir))[0]
    )
    expected = {
        "processed": counts.total(),
        "successful": counts["inferred"] + counts["copied"],
        "deduped": counts["copied"],
        "model_calls": counts["inferred"] + counts["failed"],
        **counts,
    }
    assert_rows_equal(extraction.extraction_run_summary(spark, data_dir), [expected])


def test_retry_requeues_all_failed_postings_after_snapshot(spark, data_dir, store_dir):
    postings, records, _ = initial_tables = load_stored_tables(data_dir)
    failed_ids = {row["id"] for row in postings if row["extraction_status"] == "failed"}
    requeued = [
        {**r, "extraction_status": "pending"} if r["id"] in failed_ids else r
        for r in postings
    ]
    outcomes, tables = run_reference_extraction(data_dir, [requeued, records, []])

    outcomes_df = extraction.retry_failed(spark, data_dir, store_dir)
    assert_rows_equal(
        outcomes_df, [{**row, "requeued": row["id"] in failed_ids} for row in outcomes]
    )
    store = Store(spark, data_dir, store_dir)
    assert_tables_equal(store, tables)
    assert_tables_equal(open_snapshot(store, *list_snapshots(store)), initial_tables)


def test_retry_without_dead_letters_is_noop(spark, tmp_path, store_dir):
    postings = [
        make_posting("a", "text", extraction_status="failed"),
        make_posting("b", "text"),
    ]
    input_dir = write_tables(tmp_path / "data", {POSTINGS: postings})
    assert_rows_equal(extraction.retry_failed(spark, input_dir, store_dir), [])
    assert_tables_equal(Store(spark, input_dir, store_dir), [postings, [], []])
    history_df = extraction.extraction_run_history(spark, input_dir, store_dir)
    assert history_df.collect() == [(1, "retry_failed", 0, 0, 0, 0, 0, 0, 1, 0, 0)]


def test_duplicates_are_processed_in_order_and_reuse_only_records_with_stored_hash(
    spark, tmp_path
):
    postings = [
        make_posting("unhashed", "same", 0, content_hash=None),
        make_posting("refused", "same", 1),
        make_posting("donor", "same", 2, title="Senior Tester"),
        make_posting("twin", "same", 3, title="Junior Tester"),
        make_posting("unhashed twin", "same", 4, content_hash=""),
        make_posting("shell"),
    ]
    raw_outputs = {
        "unhashed": answer(),
        "refused": "No.",
        "donor": answer(),
        "twin": "No.",
    }
    recorded_replies = [
        {
            "reply_id": reply_id,
            "id": posting_id,
            "replied_at": at(0),
            "raw_output": text,
        }
        for reply_id, (posting_id, text) in enumerate(raw_outputs.items())
    ]
    input_dir = write_tables(
        tmp_path, {POSTINGS: postings, MODEL_REPLIES: recorded_replies}
    )
    outcomes = collect_as_dicts(
        extraction.extract_insights(spark, input_dir, require_body=True)
    )
    assert {row["id"]: (row["outcome"], row["seniority"]) for row in outcomes} == {
        "unhashed": ("inferred", "Mid"),
        "refused": ("failed", None),
        "donor": ("inferred", "Senior"),
        "twin": ("copied", "Senior"),
        "unhashed twin": ("copied", "Senior"),
    }


def test_live_model_is_called_only_for_texts_without_a_record(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_reply(prompt: str) -> str:
        word = next(
            word for word in ("known", "easy", "flaky", "hopeless") if word in prompt
        )
        (calls_dir / f"{word}.{uuid.uuid4()}").touch()
        if (
            word == "hopeless"
            or len(list(calls_dir.glob("flaky.*"))) == 1
            and word == "flaky"
        ):
            raise TimeoutError
        return valid_reply

    valid_reply = answer()
    group_sizes = {"known": 3, "easy": 50, "flaky": 50, "hopeless": 8}
    postings = [
        make_posting(f"{word}{n}", word, n)
        for word, size in group_sizes.items()
        for n in range(size)
    ]
    input_dir = write_tables(
        tmp_path / "data", {POSTINGS: postings, RECORDS: [record("known1")]}
    )
    outcomes_df = extraction.extract_insights(
        spark, input_dir, model=LiveModel(lambda: fake_reply, 2)
    )

    overrides = {
        "known1": "skipped",
        "easy0": "inferred",
        "flaky0": "failed",
        "flaky1": "inferred",
    }
    assert column(outcomes_df, "outcome") == {
        row["id"]: overrides.get(
            row["id"], "failed" if row["body_text"] == "hopeless" else "copied"
        )
        for row in postings
    }
    assert Counter(call.stem for call in calls_dir.iterdir()) == {
        "easy": 1,
        "flaky": 2,
        "hopeless": 8,
    }


def test_outcomes_match_plan_when_all_replies_are_valid(spark, awkward_dir):
    outcome_by_action = {
        "skip": "skipped",
        "copy": "copied",
        "wait": "copied",
        "infer": "inferred",
    }
    actions = run_statement("plan_extraction", awkward_dir)
    expected = {row["id"]: outcome_by_action[row["action"]] for row in actions}
    model = LiveModel(lambda reply=answer(): lambda _: reply)
    outcomes_df = extraction.extract_with_live_model(spark, awkward_dir, model=model)
    assert column(outcomes_df, "outcome") == expected


def test_live_model_receives_untruncated_posting(spark, tmp_path):
    def fake_reply(prompt: str, template: str = answer(skills=["?"])) -> str:
        return template.replace("?", "Zig" if "also Zig" in prompt else "none")

    input_dir = write_tables(
        tmp_path, {POSTINGS: [make_posting("a", "word " * 5000 + "<b>also</b> Zig")]}
    )
    outcomes_df = extraction.extract_with_live_model(
        spark, input_dir, model=LiveModel(lambda: fake_reply)
    )
    assert column(outcomes_df, "skills") == {"a": ["Zig"]}


def test_tasks_call_model_from_session_config(spark, tmp_path, request):
    # Stub the server with a file containing a fake chat completion, since urllib supports file URLs.
    (tmp_path / "chat").mkdir()
    completion = {"choices": [{"message": {"content": answer(skills=["Served"])}}]}
    (tmp_path / "chat" / "completions").write_text(json.dumps(completion))
    settings = {
        extraction.MODEL_URL_SETTING: tmp_path.as_uri(),
        extraction.MODEL_NAME_SETTING: "m",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
        request.addfinalizer(partial(spark.conf.unset, key))

    input_dir = write_tables(tmp_path / "data", {POSTINGS: [make_posting("a", "text")]})
    assert column(extraction.extract_with_live_model(spark, input_dir), "skills") == {
        "a": ["Served"]
    }


def test_live_extraction_raises_without_model(spark, awkward_dir):
    with pytest.raises(ValueError, match=extraction.MODEL_URL_SETTING):
        extraction.extract_with_live_model(spark, awkward_dir)


def test_recovers_dead_letters_that_now_pass_validation(spark, tmp_path, store_dir):
    raw_outputs = {
        "good": answer(),
        "bad": "No.",
        "resolved": answer(),
        "orphan": answer(),
    }
    tables = {
        POSTINGS: [
            make_posting(key, title="Trainee", extraction_status="failed")
            for key in list(raw_outputs)[:3]
        ],
        RECORDS: [record("resolved")],
        DEAD_LETTERS: [
            {"id": key, "raw_output": text} for key, text in raw_outputs.items()
        ],
        ROLE_NAMES: ROLES,
    }
    input_dir = write_tables(tmp_path / "data", tables)
    recovered = record("good", seniority="Junior", extracted_at=DEFAULT_RUN_TIME)
    assert_rows_equal(
        extraction.recover_dead_letters(spark, input_dir, store_dir), [recovered]
    )
    postings = [
        {**tables[POSTINGS][0], "extraction_status": "done"},
        *tables[POSTINGS][1:],
    ]
    expected = [postings, [recovered, *tables[RECORDS]], tables[DEAD_LETTERS][1:]]
    assert_tables_equal(Store(spark, input_dir, store_dir), expected)


def compute_expected_full_run_tables(input_dir: str) -> list[list[dict]]:
    postings, *result_tables = load_stored_tables(input_dir)
    return run_reference_extraction(
        input_dir, [plain_jobs.scrape(input_dir, postings), *result_tables]
    )[1]


def run_report(tables: list[list[dict]], name: str, input_dir: str) -> list[dict]:
    return run_statement(
        name, input_dir, raw_postings=tables[0], structured_insights=tables[1]
    )


def test_full_run_takes_snapshot_and_publishes_all_outputs(
    spark, sample_dir, store_dir
):
    tables = compute_expected_full_run_tables(sample_dir)
    dashboard_df = full_run(spark, sample_dir, store_dir)
    assert_rows_equal(dashboard_df, run_report(tables, "dashboard_dataset", sample_dir))
    store = Store(spark, sample_dir, store_dir)
    assert_tables_equal(store, tables)
    assert_tables_equal(
        open_snapshot(store, *list_snapshots(store)), load_stored_tables(sample_dir)
    )
    assert_rows_equal(
        store.report("market"), run_report(tables, "analytics_run", sample_dir)
    )
    assert_rows_equal(
        store.report("data_quality"),
        run_report(tables, "data_quality_report", sample_dir),
    )


def test_full_run_preserves_completed_phases_and_resumes_after_failure(
    spark, awkward_dir, store_dir
):
    with pytest.raises(PhaseFailed, match="extract"):
        full_run(spark, awkward_dir, store_dir, model=FailingModel())
    for phase in PHASES[1:]:
        dashboard_df = full_run(spark, awkward_dir, store_dir, phases=[phase])
    tables = compute_expected_full_run_tables(awkward_dir)
    assert_tables_equal(Store(spark, awkward_dir, store_dir), tables)
    assert_rows_equal(
        dashboard_df, run_report(tables, "dashboard_dataset", awkward_dir)
    )


def test_full_run_creates_missing_tables(spark, empty_dir, store_dir):
    dashboard_df = full_run(spark, empty_dir, store_dir)
    assert_rows_equal(dashboard_df, run_statement("dashboard_dataset", empty_dir))
    assert all(map(Store(spark, empty_dir, store_dir).has, STORED_TABLES))
