"""A small job board dataset with mostly edge-case rows and a few skewed keys.

All data is synthetic, including the malformed pages and the corrupted model replies.
"""

import json
import random
from datetime import datetime, timedelta

from jobloom.sources import schemas
from tests.support.tables import answer, at, fetch, md5, page

SITE = "https://jobs.example"
SUFFIX = "/lisaa_suosikkeihin"

PLACES = [
    {
        "place_name": name,
        "place_kind": kind,
        "official_name": official or name,
        "scan_rank": rank,
    }
    for name, kind, official, rank in [
        ("Espoo", "city", None, 1),
        ("Helsinki", "city", None, 2),
        ("Oulu", "city", None, 3),
        ("Jyväskylä", "city", None, None),
        ("Turku", "city", None, None),
        ("Turku (Pansio)", "city", None, None),
        ("Åbo", "alias", "Turku", None),
        ("Helsingfors", "alias", "Helsinki", None),
        ("Sofia", "foreign", None, None),
        ("Malmö", "foreign", None, None),
        ("Porvoo", "unlisted", None, 4),
    ]
]
ROLES = [
    {
        "role_name": name,
        "role_kind": kind,
        "standardized_role": role or name,
        "role_hint": hint,
    }
    for name, kind, role, hint in [
        ("Data Engineer", "role", None, "moves data"),
        ("QA / Test Engineer", "role", None, None),
        ("Other", "role", None, "anything else"),
        ("tester", "alias", "QA / Test Engineer", None),
    ]
]

MISSING = [None, "", "Pending", "Unknown"]
LOCATIONS = [
    *MISSING,
    *"Helsinki|HELSINKI| espoo\xa0|Helsinki, Finland|Sofia, Oulu|Malmö|Remote, Oulu|Åbo".split(
        "|"
    ),
    *"åbo|etelä-pohjanmaa|turku (pansio)|Oulu ja Kajaani.|Katu 1 00510 Helsingfors|  ".split(
        "|"
    ),
    *"12 Main Street Espoo|PL 12345|, Espoo|Finland|Porvoo|JYVÄSKYLÄ,Oulu|3rd äVE".split(
        "|"
    ),
]
TITLES = [
    *MISSING,
    *"Data Engineer|DATA ENGINEER|\tdata engineer\xa0|Lead|Senior Team Lead| |unknown".split(
        "|"
    ),
    *"Sr. Tester|Sr Tester|International Sales|PROJEKTIPÄÄLLIKKÖ|\U0001f332 Ranger|ｚ".split(
        "|"
    ),
]
TERMS = [
    None,
    "",
    " ",
    *"SQL|sql|SQL |C|C++|Java|English".split("|"),
    'q"\\',
    "Äly",
    "Unknown",
]
TEXT_PARTS = [
    *"We use JavaScript and C++.|SQL, äly and more|size < 9|a<b|pay > 3|R&D|&lt;i&gt;".split(
        "|"
    ),
    *"<b>bold</b>|<BR/>|<!-- a > b -->|<script>go('<p>')</script>|<a title='x > y'>".split(
        "|"
    ),
    *"&amp;lt;|&#228;&#xF6;&auml;|&nbsp;|\n\t|\U0001f332|&apos;&hellip;|<?pi?>|$1".split(
        "|"
    ),
]
PAGE_PARTS = [
    *(
        f"<{t}>"
        for t in "h1 H1 h2 h4 label div DIV p p span b main article section br".split()
    ),
    *(
        f"</{t}>"
        for t in "h1 h2 h4 label div div p p SPAN b main article section br em".split()
    ),
    *"Toiminimi|Työpaikan SIJAINTI|Y-tunnus|1234567-8|12-3 (old)|Unknown|Developer|404".split(
        "|"
    ),
    *"Acme Oy - Helsinki|Beta &amp; Co Oy hires|X Oy|Y\xa0Ltd Oyj|Gamma GmbH|A -Oulu".split(
        "|"
    ),
    *"Espoo|Porvoo|Hel|sinki|Oulu, Finland|!|\n|\n| |&nbsp;|&lt;p&gt;|1 < 2|\U0001f332".split(
        "|"
    ),
    "<h4>Toiminimi</h4>",
    "<h3>Sijainti</h3>",
    "<b>y-TUNNUS</b><i>7654321-0</i>",
    "<p>Z Ab</p>",
    "<div class='wide Ad-Content'>",
    '<div data-class="content" title=" class=content">',
    '<h1 data-path="a > b">',
    "<div/>",
    "<!-- <h1>Old</h1> -->",
    "<script>a = '<main></p>';</script>",
    "<STYLE>p > b {}</STYLE>",
]
EDGE_CASE_REPLIES = [
    None,
    "",
    " \xa0\n",
    "No idea.",
    "} {",
    answer()[:-1],
    answer().replace('"', "'"),
    answer()[:-1] + ",}",
    f"{answer()} or {answer()}",
    f"{answer()},{answer()}",
    f"{answer()}] {{}}",
    "{}",
    answer(seniority=...),
    answer(skills=["SQL", None]),
    answer(skills=["SQL", 1]),
    answer(skills="SQL"),
    answer(years_experience_required=3),
    answer(is_english=2),
    answer(is_english=" no"),
    answer(frameworks_tools=None, tools=["Git"]),
]
VALID_REPLIES = [
    answer(),
    f"Sure!\n```json\n{answer(notes='pay is {open}')}\n```",
    answer(
        standardized_role=" TESTER\t",
        seniority="senior",
        skills=[" SQL ", "", "SQL", "\xa0"],
    ),
    answer(
        standardized_role="data engineer", is_english="YES", finnish_language_required=1
    ),
    answer(
        frameworks_tools=...,
        frameworks=["Qt"],
        tools=[],
        remote_work_available="remote",
    ),
    '{"seniority": 3, ' + answer(seniority="Junior", years_experience_required="3")[1:],
]


def generate_malformed_html(rng: random.Random) -> str:
    return "".join(rng.choices(PAGE_PARTS, k=rng.randrange(40)))


def generate_edge_case_tables(
    seed: int = 7, size: int = 240
) -> dict[schemas.Table, list[dict]]:
    rng = random.Random(seed)
    urls = [f"{SITE}/tyopaikat/v/{n // 2}{SUFFIX * (n % 2)}" for n in range(size * 2)]
    postings = [_generate_posting(rng, url) for url in rng.sample(urls, size)]
    ids = [row["id"] for row in postings] + [md5(url) for url in urls[:40]] + ["orphan"]
    ids = sorted(set(ids))

    def choose_with_skew(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::7], len(rows + rows[::7]))

    def random_timestamp() -> datetime:
        return at(rng.randrange(40))

    replies = [
        {
            "reply_id": n,
            "id": choose_with_skew(ids),
            "replied_at": random_timestamp(),
            "raw_output": _generate_reply(rng),
        }
        for n in range(size * 3)
    ]
    statuses = ["pending", "done", "failed", "Done", ""]
    status_changes = [
        {
            "change_id": n,
            "id": choose_with_skew(ids),
            "old_status": rng.choice([None, *statuses]),
            "new_status": rng.choice(statuses),
            "ts": random_timestamp(),
        }
        for n in range(size)
    ]
    reviews = [
        {
            "review_id": n,
            "id": choose_with_skew(ids),
            "reviewer": "desk",
            "reviewed_at": random_timestamp(),
            "finnish_required": rng.choice([True, False, None]),
        }
        for n in range(size)
    ]
    dead_letters = [
        {
            "id": posting_id,
            "raw_output": _generate_reply(rng),
            "error_message": "old",
            "failed_at": random_timestamp(),
        }
        for posting_id in rng.sample(ids, size // 3)
    ]
    return {
        schemas.POSTINGS: postings,
        schemas.RECORDS: [
            _generate_record(rng, posting_id)
            for posting_id in rng.sample(ids, size // 3)
        ],
        schemas.DEAD_LETTERS: dead_letters,
        schemas.LISTING_PAGES: shuffle_with_duplicates(
            [_generate_listing(rng, n, urls) for n in range(size // 6)]
        ),
        schemas.FETCH_LOG: shuffle_with_duplicates(
            [
                _generate_fetch(rng, n, choose_with_skew(urls[::2]))
                for n in range(size * 3)
            ]
        ),
        schemas.MODEL_REPLIES: shuffle_with_duplicates(replies),
        schemas.STATUS_CHANGES: shuffle_with_duplicates(status_changes),
        schemas.LEGACY_POSTINGS: shuffle_with_duplicates(
            [_generate_legacy_posting(rng, n, postings) for n in range(size // 2)]
        ),
        schemas.LEGACY_RECORDS: shuffle_with_duplicates(
            [_generate_legacy_record(rng, ids[:60]) for _ in range(size)]
        ),
        schemas.REVIEW_LABELS: reviews,
        schemas.PLACE_NAMES: PLACES,
        schemas.ROLE_NAMES: ROLES,
    }


def _generate_posting(rng: random.Random, url: str) -> dict:
    random_text = " ".join(random.Random(rng.randrange(70)).choices(TEXT_PARTS, k=4))
    texts = [random_text, "The common text.", "long " * 500, "", None, " "]
    text = rng.choices(texts, [12, 6, 1, 3, 1, 1])[0]
    hashes = [md5(text) if text else None, None, "", md5("stale")]
    return {
        "id": md5(url),
        "url": url,
        "title": rng.choice(TITLES),
        "company": rng.choice(
            [*MISSING, "Acme Oy", "Acme Oy", "Acme Oy", "acme oy", "Äly Ab"]
        ),
        "location": rng.choice(LOCATIONS),
        "body_text": text,
        "content_hash": rng.choices(hashes, [12, 2, 1, 1])[0],
        # 03:30 on 31 March 2024 falls in Finland's daylight saving time (DST) gap.
        "scraped_at": datetime(2024, 3, 31, 3, 30)
        + timedelta(rng.choice([-70, 0, 1, 40, 200])),
        "extraction_status": rng.choice(
            ["pending", "pending", "done", "done", "failed"]
        ),
    }


def _generate_terms(rng: random.Random) -> list | None:
    return None if rng.random() < 0.1 else rng.choices(TERMS, k=rng.randrange(7))


def _generate_record(rng: random.Random, posting_id: str) -> dict:
    return {
        "id": posting_id,
        "standardized_role": rng.choice(
            [None, "Unknown", "Other", "Data Engineer", "wizard"]
        ),
        "seniority": rng.choice(
            [None, "", "Unknown", "Junior", "Mid", "Senior", "Lead", "lead"]
        ),
        "skills": _generate_terms(rng),
        "frameworks_tools": _generate_terms(rng),
        "is_english": rng.choice([True, False, None]),
        "finnish_language_required": rng.choice([True, False, None]),
        "years_experience_required": rng.choice(
            [None, "0-2", "10+", "Not specified", "3", "many"]
        ),
        "remote_work_available": rng.choice([None, "Remote", "Hybrid", "remote"]),
        "extracted_at": datetime(2024, 5, 1)
        + timedelta(seconds=rng.randrange(10**7) / 3),
    }


def _generate_reply(rng: random.Random) -> str | None:
    return rng.choice(rng.choice([VALID_REPLIES, EDGE_CASE_REPLIES]))


def _generate_listing(rng: random.Random, page_id: int, urls: list[str]) -> dict:
    link_templates = [
        '<a href="{}">job</a>',
        "<A class=card HREF='{}'>",
        "<a\nhref = {}>",
        '<a data-href="/tyopaikat/v/decoy" title="a > b" href="{}?a=1&amp;b=2#top">',
        '<a title=" href=/tyopaikat/v/decoy" href="{}">',
        '<!-- <a href="{}"> -->',
        "<script>'<a href=\"{}\">'</script>",
        "<img alt='<a href=\"{}\">'>",
        '<link href="{}"><a name=top><a href>',
        '<abbr href="{}">',
        f'<a href="{SITE}{{}}">',
        '<a href="&#47;tyopaikat/tyo/ä">',
        '<a href="/Tyopaikat/v/1">',
    ]
    links = (
        rng.choice(link_templates).format(url.removeprefix(SITE))
        for url in rng.choices(urls, k=20)
    )
    return {
        "page_id": page_id,
        "crawl_id": rng.randrange(3),
        "page_no": rng.randrange(4),
        "fetched_at": at(rng.randrange(10)),
        "url": SITE,
        "http_status": rng.choices([200, 503, None], [8, 1, 1])[0],
        "html": rng.choices(["".join(links), "", None], [8, 1, 1])[0],
    }


def _generate_fetch(rng: random.Random, index: int, url: str) -> dict:
    pages = [
        page(content=generate_malformed_html(rng)),
        "<body>" + generate_malformed_html(rng),
        page("Page NOT FOUND"),
        page(content="<FORM>Password</FORM> Sign in"),
        " " * 200 + "<body>Wait</body>",
        "no markup " * 20,
        None,
    ]
    is_outage = 100 <= index < 330
    statuses = [403, 404, 429, 503, None, 304] + [200] * (0 if is_outage else 14)
    return fetch(
        index * 3 - 50,
        rng.choices(pages, [8, 5, 1, 1, 1, 1, 1])[0],
        rng.choice(statuses),
        crawl_id=rng.choice([1, 1, 2, 3]),
        url=url,
        attempt=rng.randint(1, 4),
        # The range includes Finland's DST gap from 03:00 to 04:00.
        ts=datetime(2025, 3, 30, 2) + timedelta(minutes=rng.randrange(0, 180, 5)),
    )


def _generate_legacy_posting(
    rng: random.Random, index: int, postings: list[dict]
) -> dict:
    row = _generate_posting(rng, f"{SITE}/tyopaikat/v/old-{index}")
    for key in ("id", "url"):
        choices = [
            row[key],
            None,
            "hot",
            f"pair-{index // 2}",
            rng.choice(postings)[key],
        ]
        row[key] = rng.choices(choices, [8, 1, 1, 3, 1])[0]
    row["extraction_status"] = rng.choices(
        [row["extraction_status"], None, "Done"], [8, 1, 1]
    )[0]
    return row


def _generate_legacy_record(rng: random.Random, ids: list[str]) -> dict:
    def serialize_terms(terms: list | None) -> str | None:
        malformed = rng.choice(
            ["", "null", "{}", "SQL, Go", '["C", 7]', '["C",]', '["C"] x', "['C']"]
        )
        valid = json.dumps(
            terms, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return None if terms is None else rng.choices([valid, malformed], [6, 1])[0]

    row = _generate_record(rng, rng.choice([None, *ids]))
    serialized_arrays = {
        name: serialize_terms(row[name]) for name in ("skills", "frameworks_tools")
    }
    return {
        **row,
        **serialized_arrays,
        "extracted_at": rng.choice([None, *map(at, range(4))]),
    }
