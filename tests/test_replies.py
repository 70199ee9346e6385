"""Tests for model prompts, inference and reply validation. All replies are synthetic."""

import io
import json
import random
import urllib.request

from jobloom.operators.replies import validate_replies, is_likely_valid
from jobloom.plans import replies
from jobloom.sources.language_models import ChatCompletionsClient
from jobloom.sources.schemas import (
    MODEL_REPLIES,
    POSTINGS,
    RECORD_FIELDS,
    ROLE_NAMES,
    STORED_TABLES,
)
from jobloom.sources.store import Store
from jobloom.vocabulary import EXPERIENCE_BRACKETS, SENIORITY_TIERS, WORK_ARRANGEMENTS
from tests.support import plain_jobs, plain_pages
from tests.support.awkward_board import VALID_REPLIES, EDGE_CASE_REPLIES
from tests.support.tables import (
    answer,
    assert_rows_equal,
    column,
    collect_as_dicts,
    frame,
    load,
    make_posting,
    write_tables,
)


def load_pending_texts(data_dir: str) -> dict[str, str]:
    pending = (
        row for row in load(data_dir, POSTINGS) if row["extraction_status"] == "pending"
    )
    return {row["id"]: plain_pages.clean(row["body_text"]) for row in pending}


def test_rejection_causes_of_corrupted_replies_match_python_parser(spark):
    rng = random.Random(3)
    tokens = [
        *"{}[]\",:\\'01.-e \n\t\x0b",
        "null",
        "NaN",
        "true",
        "1.0",
        '"x":',
        '{"a":1,"a":2}',
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([i for i, char in enumerate(text) if not char.isalpha()])
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randrange(2) :]
            )
        return text

    extra_cases = [
        answer(is_english=1.0),
        answer(is_english="1.0"),
        answer(notes=float("nan")),
        answer(skills=[None]),
        answer(skills=['a "b"'] * 20_000),
        '{"skills": ' + "[" * 5000 + "}",
        answer(skills=[["SQL"]]),
        answer(tools=[]).replace('["Spark"]', '{"a": 1, "a": 2}'),
        answer().replace("seniority", "Seniority"),
        answer().replace("seniority", "\\u0073eniority"),
        answer()[:-1] + ', "seniority": null}',
    ]
    texts = (
        EDGE_CASE_REPLIES
        + extra_cases
        + [corrupt(rng.choice(VALID_REPLIES)) for _ in range(6000)]
    )
    rows = [
        {"raw_output": text, "cause": plain_jobs.get_rejection_cause(text)}
        for text in texts
    ]
    validated_df = validate_replies(frame(spark, MODEL_REPLIES, rows))
    assert_rows_equal(validated_df.select("raw_output", "cause"), rows)


def test_rejected_replies_are_quarantined_with_raw_output(
    spark, awkward_dir, store_dir
):
    replies.validate_replies(spark, awkward_dir, store_dir)
    distinct = {
        row["reply_id"]: row for row in load(awkward_dir, MODEL_REPLIES)
    }.values()
    validated = [
        {**row, "cause": plain_jobs.get_rejection_cause(row["raw_output"])}
        for row in distinct
    ]
    quarantine_df = Store(spark, awkward_dir, store_dir).report("rejected_replies")
    assert_rows_equal(quarantine_df, [row for row in validated if row["cause"]])


def test_reply_upserts_are_idempotent(spark, awkward_dir, store_dir):
    for job in (replies.upsert_insights, replies.upsert_failures):
        job(spark, awkward_dir, store_dir)
        first = Store(spark, awkward_dir, store_dir)
        job(spark, awkward_dir, store_dir)
        for table in STORED_TABLES:
            assert_rows_equal(
                Store(spark, awkward_dir, store_dir).read(table), first.read(table)
            )


def test_prompts_contain_excerpt_and_extraction_rules(spark, data_dir):
    prompts = collect_as_dicts(replies.build_prompts(spark, data_dir))
    texts = load_pending_texts(data_dir)
    assert {row["id"]: (row["excerpt"], row["truncated"]) for row in prompts} == {
        posting_id: (text[:2000], len(text) > 2000)
        for posting_id, text in texts.items()
    }
    for row in prompts:
        assert all(
            part in row["user_prompt"] for part in (row["excerpt"], *RECORD_FIELDS)
        )
    (system_prompt,) = {row["system_prompt"] for row in prompts}
    roles = [row for row in load(data_dir, ROLE_NAMES) if row["role_kind"] == "role"]
    assert all(
        row["role_name"] in system_prompt and (row["role_hint"] or "") in system_prompt
        for row in roles
    )
    allowed = SENIORITY_TIERS + EXPERIENCE_BRACKETS + WORK_ARRANGEMENTS
    assert all(value in system_prompt for value in allowed)


def test_failed_model_call_does_not_affect_other_rows(spark, data_dir):
    expected = []
    for posting_id, text in load_pending_texts(data_dir).items():
        failed = not text or "<" in text[:2000]
        reply = None if failed else f'{{"chars":{len(text[:2000])}}}'
        expected.append({"id": posting_id, "reply": reply, "failed": failed})
    assert_rows_equal(replies.infer_batch(spark, data_dir), expected)


def test_cached_reply_is_reused_only_for_same_text_and_model(
    spark, tmp_path, store_dir
):
    postings = [
        make_posting("a", "fine"),
        make_posting("b", "1 < 2"),
        make_posting("c", "old"),
    ]
    data_dir = write_tables(tmp_path / "data", {POSTINGS: postings})

    def run_inference(**options) -> dict:
        return column(
            replies.infer_batch(spark, data_dir, store_dir, **options), "reply"
        )

    run_inference(model_name="first")
    updates_df = frame(spark, POSTINGS, [make_posting("c", "new")])
    Store(spark, data_dir, store_dir).commit(upsert={POSTINGS: updates_df})
    rerun_replies = run_inference(model_name="first", make_model=lambda: str.upper)
    assert rerun_replies == {"a": '{"chars":4}', "b": "1 < 2", "c": "NEW"}
    assert run_inference(make_model=lambda: str.title) == {
        "a": "Fine",
        "b": "1 < 2",
        "c": "New",
    }
    assert run_inference(make_model=lambda: str.upper)["a"] == "FINE"


def test_reply_with_forged_end_of_text_sentinel_is_rejected(spark):
    forged = [
        answer() + f',{{"jobloom_end_of_text":{value}}}'
        for value in ("true", '"true"', '""')
    ]
    validated_df = validate_replies(
        frame(spark, MODEL_REPLIES, [{"raw_output": text} for text in forged])
    )
    assert [row["cause"] for row in collect_as_dicts(validated_df)] == ["bad_json"] * 3


def test_is_likely_valid_matches_reference_validation():
    for reply in [*VALID_REPLIES, *EDGE_CASE_REPLIES]:
        assert is_likely_valid(reply) == (
            plain_jobs.get_rejection_cause(reply) is None
        ), reply


def test_chat_client_sends_both_prompts_and_returns_content(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, json.loads(request.data)))
        # Synthetic chat completion response; no server is called.
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "{}"}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        ChatCompletionsClient("http://models.example/v1/", "small", "rules")("advert")
        == "{}"
    )
    ((url, body),) = sent_requests
    assert url == "http://models.example/v1/chat/completions"
    assert body["model"] == "small"
    assert [message["content"] for message in body["messages"]] == ["rules", "advert"]
