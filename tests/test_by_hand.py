"""Compare job output with hand-computed results on a synthetic dataset of seven postings."""

from datetime import date

import pytest

from jobloom.catalog import jobs
from jobloom.sources import schemas
from tests.support.awkward_board import PLACES
from tests.support.tables import answer, at, fetch, make_posting, record, write_tables

JOBS = jobs()
MINUTES_PER_DAY = 24 * 60
BASE_URL = "https://jobs.example/tyopaikat/v/"
FAVORITE_URL_SUFFIX = "/lisaa_suosikkeihin"
DUPLICATE_URL = f"{BASE_URL}a{FAVORITE_URL_SUFFIX}"


def advert(posting_id, text, day, title, location, status, **fields) -> dict:
    fields |= {"title": title, "location": location, "extraction_status": status}
    return make_posting(posting_id, text, day * MINUTES_PER_DAY, **fields)


def extracted(
    posting_id, role, seniority, skills, is_english, finnish_required, years, remote
) -> dict:
    values = role, seniority, skills, [], is_english, finnish_required, years, remote
    return record(posting_id, **dict(zip(schemas.RECORD_FIELDS, values, strict=True)))


def make_review(review_id, posting_id, minute, finnish_required) -> dict:
    return {
        "review_id": review_id,
        "id": posting_id,
        "reviewed_at": at(minute),
        "finnish_required": finnish_required,
    }


INPUT_TABLES = {
    # a and b share body text; a, b and c share a normalized title. d is from February, e from April.
    schemas.POSTINGS: [
        advert("a", "SQL and JavaScript", 0, "Team Lead", "Oulu", "done"),
        advert(
            "b",
            "SQL and JavaScript",
            1,
            " team lead",
            "oulu, Finland",
            "done",
            url=DUPLICATE_URL,
        ),
        advert("c", "C++ and sql", 2, "TEAM LEAD", "Espoo", "done"),
        advert(
            "d", "other", 40, "International Sales", "Unknown", "done", content_hash=""
        ),
        advert(
            "e",
            "",
            100,
            "Lead",
            "Espoo",
            "pending",
            url=f"{BASE_URL}e{FAVORITE_URL_SUFFIX}{FAVORITE_URL_SUFFIX}",
        ),
        advert("f", None, 0, None, "Oulu", "failed"),
        advert("g", "other", 0, "Unknown", None, "done", content_hash=None),
    ],
    # Record z is an orphan with no matching posting.
    schemas.RECORDS: [
        extracted(
            "a",
            "Dev",
            "Mid",
            ["SQL", "SQL", "Java", None],
            True,
            False,
            "10+",
            "Remote",
        ),
        extracted(
            "b", "Dev", "Junior", ["SQL", "English"], True, True, "2-5", "Remote"
        ),
        extracted("c", None, None, ["C"], False, None, None, "Hybrid"),
        extracted("d", "Dev", "Mid", ["Go", "C"], False, True, "2-5", None),
        extracted("e", "Dev", "Unknown", ["Go"], None, False, None, "Hybrid"),
        extracted("z", "Dev", "Mid", None, True, True, None, None),
    ],
    schemas.DEAD_LETTERS: [
        {"id": posting_id, "raw_output": text}
        for posting_id, text in {
            "a": " ",
            "f": f"Sure! {answer()}",
            "g": "{]}",
            "y": "{}",
        }.items()
    ],
    schemas.REVIEW_LABELS: [
        make_review(1, "a", 0, False),
        make_review(2, "a", 0, True),
        make_review(3, "a", 9, None),
        make_review(4, "b", 0, True),
        make_review(5, "d", 0, False),
        make_review(6, "e", 0, False),
        make_review(7, "c", 0, True),
    ],
    schemas.FETCH_LOG: [
        fetch(1, None),
        fetch(1, None),
        fetch(2, "<H1" + "x" * 96 + " \n"),
        fetch(3, "<H1" + "x" * 97),
        fetch(4, "x" * 100),
        fetch(5, "<body><FORM>Password, Sign In" + "x" * 100),
        fetch(6, "<body><form>password" + "x" * 100),
        fetch(7, None, 503),
    ],
    schemas.LEGACY_POSTINGS: [
        {"id": "a", "url": f"{BASE_URL}c", "extraction_status": "Done"},
        {"id": None, "url": None},
        {"id": None, "url": None},
        {"id": "y", "url": "elsewhere"},
    ],
    schemas.LEGACY_RECORDS: [{"id": "z"}],
    schemas.PLACE_NAMES: PLACES,
}

EXPECTED_RESULTS = {
    "top_skills_by_seniority": [
        *[
            ("Mid", 1, "SQL", 2),
            ("Mid", 2, "C", 1),
            ("Mid", 3, "Go", 1),
            ("Mid", 4, "Java", 1),
        ],
        *[("Junior", 1, "English", 1), ("Junior", 2, "SQL", 1)],
    ],
    "category_distributions": [
        ("seniority", 1, "Mid", 3, 50.0),
        ("seniority", 2, "Junior", 1, 16.67),
        ("seniority", 3, "Unknown", 1, 16.67),
        ("seniority", 4, None, 1, 16.67),
        ("experience", 1, "2-5", 2, 66.7),
        ("experience", 2, "10+", 1, 33.3),
        ("remote", 1, "Hybrid", 2, 50.0),
        ("remote", 2, "Remote", 2, 50.0),
        ("status", 1, "done", 5, 71.43),
        ("status", 2, "failed", 1, 14.29),
        ("status", 3, "pending", 1, 14.29),
    ],
    "geographic_distribution": [
        (1, "Espoo", 2, 50.0),
        (2, "Oulu", 1, 25.0),
        (3, "oulu, Finland", 1, 25.0),
    ],
    "monthly_skill_trends": [
        (date(2025, 1, 1), "SQL", 2, 200 / 3, None),
        *(
            (date(2025, 1, 1), skill, 1, 100 / 3, None)
            for skill in ("Java", "English", "C")
        ),
        (date(2025, 2, 1), "C", 1, 100.0, 100 / 3),
        (date(2025, 2, 1), "Go", 1, 100.0, 0.0),
        (date(2025, 4, 1), "Go", 1, 100.0, None),
    ],
    "role_city_breakdown": [
        ("role_city", "Dev", "Oulu", 2, 2, 1, 1),
        ("role_city", "Dev", "Espoo", 1, 0, 0, 0),
        ("role_city", "Dev", "Unknown", 1, 0, 0, 1),
        ("role_city", "Unknown", "Espoo", 1, 0, 0, 0),
        ("role", "Dev", "*", 4, 2, 1, 2),
        ("role", "Unknown", "*", 1, 0, 0, 0),
        ("city", "*", "Oulu", 2, 2, 1, 1),
        ("city", "*", "Espoo", 2, 0, 0, 0),
        ("city", "*", "Unknown", 1, 0, 0, 1),
        ("all", "*", "*", 5, 2, 1, 2),
    ],
    "location_check": [
        ("completeness", 1, "total", 5, 100.0),
        ("completeness", 2, "null", 1, 20.0),
        ("completeness", 3, "empty", 0, 0.0),
        ("completeness", 4, "pending", 0, 0.0),
        ("completeness", 5, "invalid", 1, 20.0),
        ("completeness", 6, "valid", 4, 80.0),
        ("top", 1, "Espoo", 1, 25.0),
        ("top", 2, "Oulu", 1, 25.0),
        ("top", 3, "Unknown", 1, 25.0),
        ("top", 4, "oulu, Finland", 1, 25.0),
    ],
    "location_totals": [
        ("Espoo", False, 1, 1),
        ("Oulu", False, 1, 2),
        ("Unknown", False, 1, 3),
        ("oulu, Finland", False, 1, 4),
        ("", True, 4, None),
    ],
    "tidy_places": [
        *((name, 1, name) for name in ("Espoo", "Oulu", "Unknown")),
        ("oulu, Finland", 1, "Oulu"),
    ],
    "progress_snapshot": [(1, 5, 1, 7, 6, 120.0)],
    "skill_grounding_audit": [
        ("SQL", 2, 2, 0.0),
        ("Java", 1, 0, 100.0),
        ("English", 1, 0, 100.0),
        ("C", 2, 1, 50.0),
        ("Go", 2, 0, 100.0),
    ],
    "language_flag_calibration": [
        ("english", 1, 0, 1, 0, 1.0, 0.5),
        ("other", 0, 1, 0, 0, 0.0, None),
        ("unknown", 0, 0, 0, 1, None, None),
    ],
    "dedup_sensitivity": [
        ("content", "first_seen", 4, 3, 1, 100 / 3),
        ("content", "prefer_finnish", 4, 3, 2, 200 / 3),
        ("title", "first_seen", 3, 2, 1, 50.0),
        ("title", "prefer_finnish", 3, 2, 2, 100.0),
        ("none", "keep_all", 5, 4, 2, 50.0),
    ],
    "unique_skill_demand": [
        (1, "C", 2, 50.0, 2, 40.0),
        (2, "Go", 2, 50.0, 2, 40.0),
        (3, "SQL", 2, 50.0, 3, 60.0),
        (4, "Java", 1, 25.0, 1, 20.0),
    ],
    "duplicate_method_agreement": [
        (True, True, 2, 40.0),
        (True, False, 0, 0.0),
        (False, True, 1, 20.0),
        (False, False, 2, 40.0),
    ],
    "flag_blocked_pages": [
        (1, 1, True, "too_short"),
        (1, 2, True, "too_short"),
        (1, 3, False, None),
        (1, 4, True, "no_markup"),
        (1, 5, True, "login_wall"),
        (1, 6, False, None),
    ],
    "canonicalize_urls": [
        *((posting_id, BASE_URL + posting_id, False, None) for posting_id in "acdfg"),
        ("b", f"{BASE_URL}a", True, "a"),
        ("e", f"{BASE_URL}e{FAVORITE_URL_SUFFIX}", True, None),
    ],
    "override_seniority": [
        ("a", "Mid", "Lead", True),
        ("b", "Junior", "Junior", False),
        ("c", None, "Lead", True),
        ("d", "Mid", "Junior", True),
        ("e", "Unknown", "Unknown", False),
    ],
    "replay_dead_letters": [
        ("a", "no_reply", "resolved"),
        ("f", None, "recoverable"),
        ("g", "bad_json", "needs_model"),
        ("y", "bad_schema", "orphan"),
    ],
    "extraction_queue": [
        (
            "e",
            f"{BASE_URL}e{FAVORITE_URL_SUFFIX}{FAVORITE_URL_SUFFIX}",
            "Lead",
            None,
            "Espoo",
            "",
            None,
        )
    ],
    "write_snapshot": [
        ("20250201_000000", "raw_postings", 7, 1, "g"),
        ("20250201_000000", "structured_insights", 6, None, "z"),
        ("20250201_000000", "failed_extractions", 4, None, "y"),
        ("20250202_000000", "raw_postings", 7, 7, "g"),
        ("20250202_000000", "structured_insights", 0, None, None),
        ("20250202_000000", "failed_extractions", 0, None, None),
    ],
    "check_constraints": [
        ("postings", "null_id", "", 2),
        ("postings", "null_url", "", 2),
        ("postings", "repeated_id", "a", 2),
        ("postings", "repeated_url", f"{BASE_URL}c", 2),
        ("postings", "bad_status", "Done", 1),
        ("records", "repeated_id", "z", 2),
        ("records", "orphan", "z", 2),
    ],
    "purge_duplicates": [
        *(
            (table, posting_id, "b")
            for table in ("raw_postings", "structured_insights")
            for posting_id in "ac"
        ),
        ("failed_extractions", "a", "b"),
    ],
}


@pytest.fixture(scope="module")
def board_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, board_dir, name):
    rows = map(tuple, JOBS[name](spark, board_dir).collect())
    assert sorted(rows, key=repr) == sorted(EXPECTED_RESULTS[name], key=repr)
