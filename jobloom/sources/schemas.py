"""Explicit schemas for all input and stored tables. Schemas are never inferred."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and primary key columns."""

    name: str
    schema: str
    key: tuple[str, ...] = ("id",)

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]


POSTINGS = Table(
    "raw_postings",
    "id string, url string, title string, company string, location string, posted_date string, "
    "body_text string, content_hash string, scraped_at timestamp_ntz, extraction_status string",
)
RECORDS = Table(
    "structured_insights",
    "id string, standardized_role string, seniority string, skills array<string>, "
    "frameworks_tools array<string>, is_english boolean, finnish_language_required boolean, "
    "years_experience_required string, remote_work_available string, extracted_at timestamp_ntz",
)
DEAD_LETTERS = Table(
    "failed_extractions",
    "id string, raw_output string, error_message string, failed_at timestamp_ntz",
)
STORED_TABLES = (POSTINGS, RECORDS, DEAD_LETTERS)

# Posting columns derived from the fetched page, and record columns extracted by the model.
PAGE_FIELDS = ("title", "company", "location", "body_text", "content_hash")
RECORD_FIELDS = tuple(
    name for name in RECORDS.columns if name not in ("id", "extracted_at")
)

# Feeds have at-least-once delivery: rows with the same key are exact duplicates.
LISTING_PAGES = Table(
    "listing_pages",
    "page_id bigint, crawl_id bigint, page_no int, fetched_at timestamp_ntz, url string, "
    "http_status int, html string",
    key=("page_id",),
)
FETCH_LOG = Table(
    "fetch_log",
    "crawl_id bigint, seq bigint, ts timestamp_ntz, url string, attempt int, http_status int, "
    "html string",
    key=("crawl_id", "seq"),
)
MODEL_REPLIES = Table(
    "model_replies",
    "reply_id bigint, id string, replied_at timestamp_ntz, raw_output string",
    key=("reply_id",),
)
STATUS_CHANGES = Table(
    "status_changes",
    "change_id bigint, id string, old_status string, new_status string, ts timestamp_ntz",
    key=("change_id",),
)
REVIEW_LABELS = Table(
    "review_labels",
    "review_id bigint, id string, reviewer string, reviewed_at timestamp_ntz, "
    "finnish_required boolean",
    key=("review_id",),
)

# Legacy backup schemas that predate content hashes and array columns. No constraints are enforced.
LEGACY_POSTINGS = Table(
    "legacy_postings",
    "id string, url string, title string, company string, location string, posted_date string, "
    "body_text string, scraped_at timestamp_ntz, extraction_status string",
)
LEGACY_RECORDS = Table(
    "legacy_insights",
    "id string, standardized_role string, seniority string, skills string, "
    "frameworks_tools string, is_english boolean, extracted_at timestamp_ntz",
)

# Records for tools without array support: both array columns are serialized as JSON strings.
FLAT_RECORDS = Table("flat_insights", RECORDS.schema.replace("array<string>", "string"))

PLACE_NAMES = Table(
    "place_names",
    "place_name string, place_kind string, official_name string, scan_rank int",
    key=("place_name",),
)
ROLE_NAMES = Table(
    "role_names",
    "role_name string, role_kind string, standardized_role string, role_hint string",
    key=("role_name",),
)
