"""Small synthetic input tables made up mostly of edge cases.

Values are sampled from short lists to produce many ties, duplicates and hot keys. Many strings are
deliberately malformed.
"""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from homesift import schemas
from homesift.wording import GREEK_LABELS, GREEK_VOCABULARY
from tests import site
from tests.helpers import Row, create_arrow_table

_NAN, _INF = float("nan"), float("inf")
_EDGE_CASE_PRICES = [1e5, 0.1, 1e12, 0, -1, _INF]
_TEXTS = [
    *(
        None,
        "",
        " ",
        "None",
        "nan",
        "null",
        "007",
        "#1",
        "a,b",
        'say "a"',
        '"',
        '""',
        "\\",
        '\\"',
    ),
    *("a\nb", "a\r\nb", "a\rb", "\r", "\n", " a\t", "\xa0a", "\ufeffa", "a\x00b", "🏠"),
    *("${x}", "α\N{COMBINING ACUTE ACCENT}"),
]
_CODES = [
    None,
    None,
    "",
    "hot",
    "hot",
    "hot",
    "Hot",
    "01",
    "1",
    *map(str, range(100, 120)),
]
_LABELS = [
    *(
        "Κήπος:",
        "ΚΉΠΟΣ:",
        "κήπος:",
        "a.b",
        "`",
        "x,\ny",
        '"q"',
        " a ",
        "listing_id",
        "Listing_ID",
    )
]
_PATHS = (
    [f"/ad/{n}" for n in range(90)]
    + ["/ad/hot"] * 40
    + ["/ad/1/", "/ad/1?page=2", "/ad/σ#a"]
)
_NUMERIC_STRINGS = [
    "1.234,50",
    "\xa012 ",
    "+3",
    "0",
    "-5",
    "1e3",
    "",
    "NaN",
    "1,2,3",
    "5,",
    "١٢",
    "1 2",
]
_FIELD_TEXTS = {
    "code": _CODES,
    "report_code": [None] * 300 + ["", *map(str, range(100, 200))],
    "transaction": ["Πώληση", "Ενοικίαση"] * 6
    + ["Ζήτηση για Ενοικίαση", "Ανταλλαγή ", "", None],
    "type": ["Δυάρια", "δυάρια", "Δυάρια, Τριάρια", "Πώληση", "", None],
    "location": ["Κέντρο", "Κέντρο", "Λόφος", "", None],
    "area": ["100"] * 25
    + ["80-120", "80 - 100-1", "-5", "5-", "0", "85,5", "85 τ.μ", None],
    "price": ["250", "2.500", "€ 25.000 Συζητήσιμη", "250.000", "(90 €)"] * 6
    + [None, *_NUMERIC_STRINGS],
    "price_per_sqm": ["2.500", "2.375", "2.625", "2.626", None] * 6 + _NUMERIC_STRINGS,
    "stone": ["Λυόμενο", "Loft", None],
    "floor": [
        "Ημιυπόγειο",
        "Ισόγειο ",
        "3ος",
        " 1.5ος\xa0",
        "5ος+",
        "-1",
        "ος",
        "1ος2",
        "",
        None,
    ],
    "bedrooms": [
        "02",
        "+1",
        "-1",
        " 3\xa0",
        "5+",
        "2.5",
        "2147483647",
        "2147483648",
        "",
        None,
    ],
    "bathrooms": ["1", "0000000000002", "1d", None],
    "energy_performance_index": [
        *"ΑΖΗΘHZAα+",
        "Θ+",
        "H+",
        "Γ++",
        " Γ",
        "Εξαιρείται",
        "",
        None,
    ],
    "view": ["Θέα θάλασσα, Θέα βουνό", "Θέα", "ἀ", None],
    "other": ["a\n\nb", "a\r\nb", "", None],
    "upload_date": [
        *("Δευτέρα, 4 Ιαν 2021", "4 jAn 2021", " 04\xa0Μάι  2021 ", "a b 4 Ιαν 2021"),
        *(
            "29 Φεβ 2023",
            "29 Φεβ 2024",
            "1 2 Ιαν 2021",
            "4 Ιαν 0000",
            "0 Ιαν 2021",
            "4 ιαν 2021",
        ),
        *(
            "Τρίτη,4 Ιαν 2021",
            "σήμερα 10:00",
            "Σήμερα",
            "4 January 2021",
            "10 Οκτ 1582",
            "",
            None,
        ),
    ],
    "available_date": [
        *(
            "5/Jan/2021",
            "Μαρ/2021",
            "2021",
            "31/Feb/2021",
            "5/1/2021",
            "/2021",
            "5//2021",
            " 2021",
        ),
        *("2021\n", "5/2021", "0001", "", None),
    ],
    "construction_year": [
        *("περίπου 1995", "περ. 1995", "1990-1995", "95", "0000", "19 95", "", None),
    ],
    "renovation_year": ["2010", "20100", None],
}
# A dense urban cluster, both sides of the antimeridian, and the North Pole.
_COORDINATES = [(35.33, 25.13)] * 3 + [
    (-16.8, 179.999),
    (-16.8, -179.999),
    (89.999, 0),
    (89.999, 170),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = Random(seed)
    _write(
        folder,
        page_snapshots=_snapshots(rng),
        crawl_plan=_generate_crawl_plan(rng),
        url_ledger=_ledger(rng),
        raw_listings=[
            _generate_raw_record(rng, record_id) for record_id in range(-20, 480)
        ],
        listings=[
            _generate_listing(rng, listing_id)
            for listing_id in rng.sample(range(-50, 950), 700)
        ],
        legacy_files=_generate_legacy_files(rng),
        log_lines=_generate_log_lines(rng),
        pages=[
            {"page_id": n, "html": generate_malformed_html(rng) if n else None}
            for n in range(60)
        ],
    )


def write_empty_tables(folder: Path) -> None:
    _write(folder)


def generate_malformed_html(rng: Random) -> str:
    """Generate HTML with unclosed, unmatched and deeply nested tags."""
    fragments = [
        *(
            "<li>",
            "</li>",
            "<LI class=a>",
            "<ul>",
            "</ul>",
            "<h1>",
            "</H1 >",
            "<b>",
            "</b>",
        ),
        *(
            "<br>",
            "<article>",
            "</article>",
            "<p>",
            "</p>",
            "<li/>",
            "</i>",
            "<a>",
            "</a>",
        ),
        "<i>" * 7,
        *(
            '<a href="/x?a=1&amp;b">',
            "<A title='>' HREF=/y/>",
            '<a data-href="no" href>',
            "<ab>",
        ),
        *(
            "<!-- <li> -->",
            "<script>'</li>&amp;'</script>",
            "<style>a>b{}</style>",
            "<!DOCTYPE x>",
        ),
        *(
            "α",
            " ",
            "\n",
            "1 < 2",
            "&amp;lt;",
            "&euro;",
            "&zzz;",
            "&#932;",
            "&#x3a4 ",
            "&notit; ",
        ),
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(40)))


def _write(folder: Path, **tables: list[Row]) -> None:
    tables["field_labels"] = [
        {"label": label, "field": field, "precedence": precedence}
        for field, labels in GREEK_LABELS.items()
        for precedence, label in enumerate(labels)
    ]
    tables["vocabulary"] = [
        {"term": term, "field": field, "step_no": step_no, "replacement": replacement}
        for field, terms in GREEK_VOCABULARY.items()
        for step_no, (term, replacement) in enumerate(terms.items())
    ]
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


def _generate_field_texts(rng: Random) -> Row:
    return {field: rng.choice(texts) for field, texts in _FIELD_TEXTS.items()}


def _generate_ad_html(rng: Random) -> str:
    extra_fragments = [
        "<h1> a &amp; <b>b</h1>",
        "<td class=value>stray</td>",
        "<dl class='x attribute'><dt>Κήπος:</dt><dd>(Ναι).</dd><dt></dt><dd>&nbsp;</dl>",
        "<dl class=attribute><dt>Τιμή</dt><dd>300</dd><dt>Εμβαδό (τ.μ.):</dt><dd>60</dd></dl>",
        "<dl class=attribute><dt>Κήπος:</dt></span><dd>Όχι</dd></dl>",
        '<div class="classi-text mrg-top-md"><div><p>x</p></div><p> ((y) z)\n</div><p>no</p>',
        '<div class="classi-text mrg-top-md"><p>x</p></div><p>no</p>',
        '<a class="btn btn-secondary" href="/maps/place/-35.5,+25,17z">',
        '<a class="btn btn-secondary" href="/signin">',
    ]
    fields = _generate_field_texts(rng)
    if rng.random() < 0.75:
        fields["code"] = f"new{rng.randrange(20)}"
    return site.make_ad_html(**fields) + "".join(rng.sample(extra_fragments, 2))


def _snapshots(rng: Random) -> list[Row]:
    def generate_fetch_metadata() -> Row:
        status = rng.choice([200] * 30 + [None, 203, 404, 410, 429, 503])
        return {
            "status": status,
            "hours": rng.choice([0, 0.25, 1, 24, 25, 24 + 1 / 3.6e9]),
        }

    rows_by_key = {}
    for crawl_id in range(1, 15):
        day = rng.randint(1, 5)
        index_pages = [
            site.make_index_page(
                day,
                n,
                *rng.choices([None, "", *_PATHS], k=6 * (n != 4)),
                **generate_fetch_metadata(),
            )
            for n in [1, 2, 3, 4, *rng.choices(range(7), k=2)]
            if rng.random() < 0.93
        ]
        ads = [
            site.make_snapshot(
                day,
                path,
                rng.choice([_generate_ad_html(rng)] * 15 + [None, ""]),
                **generate_fetch_metadata(),
            )
            for path in rng.choices(_PATHS, k=40)
        ]
        refetched_ads = [
            {**ad, "fetched_at": ad["fetched_at"] + timedelta(seconds=1)}
            for ad in ads[:5]
        ]
        for row in index_pages + ads + refetched_ads:
            rows_by_key[crawl_id, row["url"], row["fetched_at"]] = {
                **row,
                "crawl_id": crawl_id,
            }
    distinct_rows = list(rows_by_key.values())
    return rng.sample(distinct_rows, len(distinct_rows)) + rng.choices(
        distinct_rows, k=60
    )


def _generate_crawl_plan(rng: Random) -> list[Row]:
    return [
        {
            "crawl_id": crawl_id,
            "pref": rng.choice([1, 1, 1, -2]),
            "planned_at": site.CRAWL_START_TIME
            + timedelta(hours=rng.choice([0, 20, 40, 60, 80, 100])),
            "max_pages": rng.choice([None, 0, -1, 1, 3]),
        }
        for crawl_id in range(2, 17)
    ]


def _ledger(rng: Random) -> list[Row]:
    return [
        {
            "url": rng.choice(["", " ", "\xa0"])
            + url
            + rng.choice(["", "\r", "\u3000"]),
            "outcome": rng.choice(
                [None, "accepted", "bad_area", "bad_price", "fetch_failed"]
            ),
            "run_id": rng.randint(1, 3),
        }
        for url in rng.choices(
            ["", "htt", *(site.BASE_URL + p for p in _PATHS[:14])], k=30
        )
    ]


def _generate_identity_fields(rng: Random, row_id: int) -> Row:
    ad_url = f"{site.BASE_URL}/ad/{row_id}"
    extra_attrs = [
        {"label": rng.choice([None, "", *_LABELS]), "value": rng.choice(_TEXTS)}
        for _ in range(rng.randrange(4))
    ]
    return {
        "url": rng.choice(
            [ad_url] * 4 + [None, f"{site.BASE_URL}/ad/{row_id + 1}", ""]
        ),
        "code": rng.choice([f"own{row_id}"] * 50 + _CODES),
        "fetched_at": datetime(2024, 3, 31, 3, 30, 0, 1)
        + timedelta(30 * rng.randrange(-8, 8)),
        "name": rng.choice(_TEXTS),
        "description": rng.choice(_TEXTS),
        "extra_attrs": rng.choice(
            [None, extra_attrs, extra_attrs, [*extra_attrs, None]]
        ),
    }


def _generate_raw_record(rng: Random, record_id: int) -> Row:
    return {
        **_generate_field_texts(rng),
        **_generate_identity_fields(rng, record_id),
        "record_id": record_id,
    }


def _generate_listing(rng: Random, listing_id: int) -> Row:
    lat, lon = rng.choice(_COORDINATES)
    stddev = rng.choice([0, 1e-5, 5e-4, 1e-2])
    jittered_coords = {
        "lat": lat + rng.gauss(0, stddev),
        "lon": lon + rng.gauss(0, stddev),
    }
    invalid_coords = [
        None,
        {"lat": 0, "lon": 0},
        {"lat": _NAN, "lon": 1},
        {"lat": 1},
        {},
    ]
    return {
        **_generate_identity_fields(rng, listing_id),
        "listing_id": listing_id,
        "run_id": rng.randint(1, 5),
        "transaction": rng.choice(["Sale"] * 5 + ["Rent"] * 3 + [""]),
        "type": rng.choice(["Studio"] * 4 + ["Condo", "", None]),
        "location": rng.choice(["Κέντρο"] * 5 + ["Λόφος", "Λόφος ", "", None]),
        "area": rng.choice(
            [47.5, 48, 48.5, 49.5, 100.1, 101.1] * 6 + [0, -1, _NAN, _INF]
        ),
        "price": rng.choice([rng.lognormvariate(12, 0.3)] * 20 + _EDGE_CASE_PRICES),
        "price_per_sqm": rng.choice([0.1 + 0.2, 1e-300, -_INF, _NAN]),
        "floor": rng.choice([None, 0.0, 1.0]),
        "bedrooms": rng.choice([None, -1, 2]),
        "other": rng.choice([None, "", "a, b", "a,a ,\xa0a", ", ,", "A,b"]),
        "upload_date": rng.choice([None, None, date(2023, 2, 28), date(2024, 2, 29)]),
        "construction_year": rng.choice([None, date(1, 1, 1), date(1995, 1, 1)]),
        "coordinates": rng.choice([jittered_coords] * 30 + invalid_coords),
        "negotiable": rng.random() < 0.3,
    }


def _generate_legacy_files(rng: Random) -> list[Row]:
    values_by_column = {
        "code": ["007", "", " 1"],
        "price": ["100.0", "1000", "10000", "100000.0", "1e3", " 5", "-1", ""],
        "area": ["50.0", "50.", "0"],
        "price_per_sqm": ["200.0", "190", "210", "211"],
        "bedrooms": ["2.0", "2.5", "-1", "1234567890", "02"],
        "upload_date": [
            "2021-01-04",
            "2021-02-30",
            "Δευτέρα, 4 Ιαν 2021",
            "σήμερα",
            "2021-1-4",
        ],
        "construction_year": [
            "1995-01-01 00:00:00",
            "1995-01-01 10:00:00",
            "περίπου 1995",
            "95",
        ],
        "coordinates": [
            "['35.1', '20.2']",
            "['1', '-2', '17z']",
            "['ignin']",
            "['1', 'x']",
            "[]",
        ],
        "negotiable": ["True", "False", "true"],
        "name": ["None", "a,b", 'say "a"', '"', "a\n\nb", "a\r\nb", "\\"],
        "Κήπος:": ["Ναι", ""],
        "": ["x", ""],
    }

    def generate_csv_text() -> str | None:
        header = [*rng.sample(list(values_by_column), 11), "code", "Κήπος:"]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        writer.writerow(header)
        for _ in range(rng.randrange(12)):
            writer.writerow(rng.choice(values_by_column[name]) for name in header)
        csv_text = buffer.getvalue()
        malformed = [
            csv_text[: rng.randrange(len(csv_text))],
            csv_text + "," * 12 + '"a\n',
            csv_text + "x",
        ]
        return rng.choice(
            [csv_text] * 5 + [csv_text.rstrip("\r\n"), *malformed, None, "", "\r\n\n"]
        )

    file_names = ("data.csv", "data_backup.csv", "notes.txt")
    files = [
        (pref, name) for pref in range(30) for name in file_names if rng.random() < 0.75
    ]
    return [
        {
            "file_id": file_id,
            "pref": pref,
            "file_name": name,
            "csv_text": generate_csv_text(),
        }
        for file_id, (pref, name) in enumerate(files)
    ]


def _generate_log_lines(rng: Random) -> list[Row]:
    def generate_log_text() -> str:
        edge_case_dates = ["27-03-2022", "29-02-2022", "01-01-0000", "1-1-2022"]
        day = rng.choice(["01-12-2022"] * 9 + edge_case_dates)
        time = rng.choice(["03:30"] * 9 + ["23:59", "24:00", "10:60"])
        count = rng.choice(["0", "007", "12", "12", "9" * 18, "9" * 19, "-1"])
        message = rng.choice([f"Got {count} new urls.", f"Scraped {count} entities."])
        return f"{day} {time} : {message}"

    return [
        {
            "line_id": line_id,
            "pref": rng.choice([1, 1, 1, 2, 3]),
            "log_text": rng.choice(
                [generate_log_text()] * 9
                + [f" {generate_log_text()}\r", generate_log_text()[:-1], "", None]
            ),
        }
        for line_id in rng.sample(range(-50, 500), 300)
    ]
