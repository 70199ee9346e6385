"""Test HTML and text parsing against a standard-library reference parser and fixed test cases."""

import random
import time

import pytest
from pyspark.sql.functions import array_join, col, lit, regexp_extract_all

from jobloom.functions.places import canonical_city, normalize_location
from jobloom.functions.text import SPACE, WHITE_SPACE
from jobloom.operators import discovery, pages, prompts
from jobloom.plans import crawl, replies
from jobloom.sources.lookups import Gazetteer
from jobloom.sources.schemas import FETCH_LOG, LISTING_PAGES, PLACE_NAMES, POSTINGS
from jobloom.sources.store import Store
from tests.support import plain_jobs, plain_pages
from tests.support.awkward_board import PLACES, generate_malformed_html
from tests.support.tables import (
    assert_rows_equal,
    column,
    collect_as_dicts,
    fetch,
    frame,
    load,
    page,
    make_posting,
    write_tables,
)

PAGE_JOBS = [
    crawl.extract_titles,
    crawl.extract_main_text,
    crawl.extract_labelled_fields,
    crawl.extract_company,
    crawl.extract_location,
    crawl.extract_registry_id,
]


@pytest.fixture(scope="module")
def gazetteer(spark):
    return Gazetteer.load(frame(spark, PLACE_NAMES, PLACES))


@pytest.fixture(scope="module")
def soup_dir(tmp_path_factory):
    rng = random.Random(1)
    fetch_log = [fetch(seq, generate_malformed_html(rng)) for seq in range(3000)] + [
        fetch(-1, None)
    ]
    return write_tables(
        tmp_path_factory.mktemp("soup"), {FETCH_LOG: fetch_log, PLACE_NAMES: PLACES}
    )


@pytest.mark.parametrize("source", ["sample_dir", "soup_dir"])
@pytest.mark.parametrize("job", PAGE_JOBS)
def test_page_fields_match_reference_parser(spark, request, job, source):
    input_dir = request.getfixturevalue(source)
    expected = [
        row for row in plain_jobs.fetches(input_dir) if row["http_status"] == 200
    ]
    assert_rows_equal(job(spark, input_dir), expected)


def test_classifies_every_fetch_attempt(spark, data_dir):
    assert_rows_equal(
        crawl.classify_fetches(spark, data_dir), plain_jobs.fetches(data_dir)
    )


def test_parses_valid_pages_and_reports_rejected_pages(spark, data_dir, store_dir):
    fetch_log = plain_jobs.fetches(data_dir)
    parsed_df = crawl.hydrate_pages(spark, data_dir, store_dir)
    assert_rows_equal(parsed_df, [row for row in fetch_log if row["outcome"] == "ok"])
    rejected_df = Store(spark, data_dir, store_dir).report("rejected_pages")
    expected = [row for row in fetch_log if row["outcome"] in ("blocked", "bad_title")]
    assert_rows_equal(rejected_df.select("crawl_id", "seq", "url"), expected)
    assert {row["reason"] for row in collect_as_dicts(rejected_df)} == {
        "too_short",
        "no_markup",
        "login_wall",
        "bad_title",
    }


def test_links_match_reference_parser(spark, data_dir):
    expected = [
        {"page_id": listing["page_id"], "link_no": link_no, "url": url}
        for listing in plain_jobs.listings(data_dir)
        for link_no, url in enumerate(listing["urls"], start=1)
    ]
    assert_rows_equal(crawl.extract_links(spark, data_dir), expected)


def test_clean_text_matches_reference_parser(spark, data_dir):
    texts = {
        row["id"]: plain_pages.clean(row["body_text"])
        for row in load(data_dir, POSTINGS)
    }
    expected = [
        {"id": i, "clean_text": text, "n_chars": len(text)} for i, text in texts.items()
    ]
    assert_rows_equal(replies.clean_text(spark, data_dir), expected)


def assert_extracted_field(spark, operator, field, cases, *args):
    fetch_log_df = frame(
        spark, FETCH_LOG, [fetch(seq, html) for seq, html in enumerate(cases)]
    )
    actual = column(operator(fetch_log_df, *args), field, key="seq")
    assert {html: actual[seq] for seq, html in enumerate(cases)} == cases


def test_extracts_titles(spark):
    cases = {
        "<h1>Data <b>Engineer</b></h1>": "DataEngineer",
        "<div><h1>Open <i>ended</div> after": "Openended",
        "<!-- <h1>Old</h1> --><H1 title='a > b'>R&amp;D</H1>": "R&D",
        "<h1> </h1><h1>Second</h1>": "",
        "<h1>Cut <b": "Cut <b",
        "<script><h1>Never closed</h1>": "Unknown",
    }
    assert_extracted_field(spark, pages.extract_titles, "title", cases)


def test_extracts_main_text(spark):
    cases = {
        "<article>a</article><main>b<script>x</script><p>c</p></main>": "b c",
        '<div class="Job-Content"><div>a</div>b</div>c': "a b",
        "<head><title>t</title></head>one  two</em>three": "t one  two three",
    }
    assert_extracted_field(spark, pages.extract_main_text, "body_text", cases)


def test_extracts_company(spark, gazetteer):
    cases = {
        "<p>Acme Oy - Helsinki</p>": "Acme Oy",
        "<p>Hi!\nAcme\n(North) -\nOulu</p>": "Acme\n(North)",
        "<p>A - Oulu!\nAcme - Oulu</p>": "Unknown",
        "<h4>Toiminimi</h4><p>Beta Labs</p>": "Beta Labs",
        "<p>Hello! We are Gamma Oy and we hire</p>": "We are Gamma Oy",
        "<p>Delta Oy</p>": "Unknown",
        "<p>X Oy</p>": "X Oy",
    }
    assert_extracted_field(spark, pages.extract_company, "company", cases, gazetteer)


def test_extracts_location(spark, gazetteer):
    cases = {
        "<h3>Työpaikan sijainti</h3><span>OULU, Finland</span>": "Oulu",
        "<p>Helsinki or Espoo</p>": "Espoo",
        "<div><p>none</p></div><p>Helsinki</p><p>Espoo</p>": "Helsinki",
        "<p>Porvoo</p>": "Unknown",
    }
    assert_extracted_field(spark, pages.extract_location, "location", cases, gazetteer)


def test_normalizes_cities_and_locations(spark, gazetteer):
    cases = {
        "HELSINKI, Finland": ("Helsinki", "Helsinki"),
        "Asemakatu 1 00510 Helsinki": ("Helsinki", "Asemakatu 1 00510 Helsinki"),
        "Oulu ja Kajaani.": ("Oulu", "Oulu Ja Kajaani."),
        "turku (pansio)": ("Turku (Pansio)", "Turku (Pansio)"),
        "Åbo": ("Turku", "Åbo"),
        "åbo": ("Åbo", "Åbo"),
        "helsingfors": ("Unknown", "Helsingfors"),
        "Sofia, Helsinki": ("Unknown", "Sofia"),
        "Remote, Oulu": ("Oulu", "Remote"),
        "\xa0etelä-pohjanmaa": ("Etelä-Pohjanmaa", "Etelä-Pohjanmaa"),
        "Finland": ("Unknown", "Finland"),
        "İZMIR": ("Unknown", "İzmir"),
        ", Espoo": ("Espoo", None),
        "Pending": ("Unknown", None),
        None: ("Unknown", None),
    }
    location = col("location")
    postings_df = frame(spark, POSTINGS, [{"location": text} for text in cases])
    actual_df = postings_df.select(
        location, canonical_city(location, gazetteer), normalize_location(location)
    )
    assert {
        text: (city, normalized) for text, city, normalized in actual_df.collect()
    } == cases


def test_whitespace_regex_matches_whitespace_character_set(spark):
    characters = "".join(map(chr, range(1, 0xD800)))
    matched = array_join(regexp_extract_all(lit(characters), lit(SPACE), 0), "")
    assert spark.range(1).select(matched).first()[0] == WHITE_SPACE


def test_handles_invalid_utf8_and_oversized_html_entities(spark):
    # Deliberately malformed input: Latin-1 bytes decoded as UTF-8, and oversized numeric entities.
    raw_bytes = b"<h1>p\xe4 &#" + b"9" * 5000 + b"; &#" + b"0" * 5000 + b"228;</h1>"
    malformed_col = lit(raw_bytes).cast("string")
    expected = "p\ufffd \ufffd ä"
    fetch_log_df = frame(spark, FETCH_LOG, [fetch(1)]).withColumn("html", malformed_col)
    assert pages.extract_titles(fetch_log_df).first().title == expected
    postings_df = frame(spark, POSTINGS, [make_posting("a")]).withColumn(
        "body_text", malformed_col
    )
    assert (
        prompts.with_clean_text(postings_df).select("clean_text").first()[0] == expected
    )


def test_pathological_html_is_fully_parsed_within_time_limit(spark, gazetteer):
    # Synthetic input designed to trigger regex backtracking and deep recursion.
    fragments = ["<p>x", "</i>", "a line\n", " ", "<a b='c' ", "<!", "< ", "&"]
    fragments.append("<h2>Sijainti</h2><p></p>")
    texts = [fragment * 20_000 for fragment in fragments] + ["<a " + "b='c' " * 20_000]
    suffix = "><b>Y-tunnus</b><i>1-2</i><a href=/tyopaikat/v/1>"
    documents = [page(content=text + suffix) + text for text in texts]
    listings = [
        {"page_id": n, "http_status": 200, "html": html}
        for n, html in enumerate(documents)
    ]
    fetch_log_df = frame(
        spark, FETCH_LOG, [fetch(seq, html) for seq, html in enumerate(documents)]
    )
    postings_df = frame(
        spark,
        POSTINGS,
        [make_posting(str(n), html) for n, html in enumerate(documents)],
    )

    start_time = time.monotonic()
    assert {
        row["registry_id"]
        for row in collect_as_dicts(pages.parse_pages(fetch_log_df, gazetteer))
    } == {"1-2"}
    links_df = discovery.extract_page_links(frame(spark, LISTING_PAGES, listings))
    assert {len(row["urls"]) for row in collect_as_dicts(links_df)} == {1}
    cleaned_rows = collect_as_dicts(prompts.with_clean_text(postings_df))
    assert all("Y-tunnus 1-2" in row["clean_text"] for row in cleaned_rows)
    assert time.monotonic() - start_time < 60
