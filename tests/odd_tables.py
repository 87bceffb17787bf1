"""Small input tables in which nearly every row is awkward. All content is made up for the tests.

They keep only what the real tables promise: some columns are never null, and rows with the same
key are copies. Values come from small pools, so ties, repeats and frequent keys are everywhere.
"""

import random
from pathlib import Path
from urllib.parse import urlencode

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import at, card, page
from townsift.functions.urls import PAGING_PARAMETERS, RECENCY_CODES, WORK_MODE_CODES
from townsift.queries.inputs import JOB_SITE
from townsift.sources.tables import SCHEMAS

CITIES = [
    *(
        "England",
        "Wales",
        "Wales*",
        "wales",
        None,
        "",
        "*",
        "Other",
        " Ashford *",
        "Ashford",
        "Ashfordham",
    ),
    *(
        "Brookéton",
        "Port_Lyn",
        "Wick%Sands",
        "O\\'Dell",
        "Holt, Upper",
        "Tab\t",
        "_ork",
        "St. Ives (N)",
        "Mere\\",
    ),
]
PLACES = [
    *(
        "ASHFORD",
        "ASHFORD",
        "ASHFORDHAM",
        "Ashford",
        " ASHFORD",
        "ASFORD",
        "AHSFORD",
        "BROOKÉTON",
        "BROOKETON",
    ),
    *(
        "PORT LYN",
        "PORT\nLYN",
        "PORT_LYN",
        "WICK BY THE SANDS",
        "O'DELL",
        "HOLT, UPPER",
        "TAB\t",
        "YORK",
        "😀ORK",
    ),
    *(
        "ST. IVES (N)",
        "STX IVES (N)",
        "MERE",
        "WALES",
        "OTHER",
        "",
        "NEWTOWN",
        "FARMOOR",
        "UNIT 4",
        'THE "MILL"',
    ),
]
SPENDS = [
    *(
        "100",
        "100.00",
        "1e2",
        " 150.50\t",
        "-7",
        "+3",
        ".5",
        "12.",
        "0",
        "0.0000005",
        "-0.0000005",
        "2.5E-1",
    ),
    *(
        None,
        "",
        "1,000",
        "£5",
        "NaN",
        "1e30",
        "1 2",
        "--1",
        "9999999999999999999999.999999",
        "1" + "0" * 22,
    ),
]
COMPANIES = [
    None,
    "",
    "7",
    "007",
    "7 ",
    "é",
    "😀",
    "\uffee",
    *["hot"] * 12,
    *map(str, range(10, 30)),
]
JOBS = [None, "", *["1000"] * 10, *map(str, range(1001, 1021))]
COUNTS = [
    None,
    0,
    0,
    1,
    10,
    11,
    25,
    "1,024+",
    "1.5K",
    "many",
    "",
    "9" * 25,
    "<b>2</b><!-- 7 -->&#43;",
]
HTML_NOISE = [
    "<br>",
    "</em>",
    "<li>",
    "</li>",
    "</div>",
    "<!--<li>-->",
    "<script>'<li>'</script>",
    "<ul><li>x</li></ul>",
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every input table to a folder. Those not given are empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class EdgeCaseTables:
    """The tables for one seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def build(self) -> dict[str, list[tuple]]:
        pick = self._pick
        searches = self._searches()
        files = self._files()
        manifest = [
            (name, f"https://files.example.org/exports/{n % 9}")
            for n, (name, *_) in enumerate(files[::3])
        ]
        manifest += [
            (f"new_{n}.csv", f"https://files.example.org/exports/{n}")
            for n in range(12)
        ]
        return {
            "raw_addresses": self._with_copies(
                [self._address_row() for _ in range(160)]
            ),
            "raw_cities": self._with_copies([(city,) for city in CITIES]),
            "raw_localities": [(name,) for name in [*CITIES[4:], "Newtown", "%moor"]],
            "landed_files": files,
            "file_manifest": self._with_copies(manifest),
            "searches": searches,
            "url_requests": [
                (n, pick([1, 1, 999, *range(30)]), *self._overrides())
                for n in range(80)
            ],
            "responses": self._with_copies(self._responses(searches)),
            "search_pages": self._with_copies(
                [*map(self._stored_page, range(120)), *self._similar_pages()]
            ),
            "detail_pages": self._with_copies(self._detail_pages()),
            "job_labels": [
                (str(job), pick(["care", "trade"])) for job in [*range(1000, 1016), 5]
            ],
            "pages": [(n, None, self._result_html()) for n in range(20)],
            "advert_pages": self._with_copies([self._advert(n) for n in range(40)]),
            "feed_cards": self._with_copies([self._feed_card(n) for n in range(60)]),
        }

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5) + rows[:1] * 10
        self._random.shuffle(rows)
        return rows

    def _moment(self):
        return at(
            days=self._pick([0, 0, 1, 1, 2, 6, 7, 8]),
            microseconds=self._pick([0, 0, 0, 1, -1]),
        )

    def _address_row(self) -> tuple:
        pick = self._pick
        lines = [
            f"{pick([1, 2])} HIGH ST",
            *self._random.choices(PLACES, k=pick([1, 1, 2, 3])),
            "AB1 2CD",
        ]
        address = pick([",\n"] * 6 + [",\r\n", ", ", "\n"]).join(
            lines[pick([0, 0, 0, 1]) : pick([None, None, -1])]
        )
        return (
            pick(COMPANIES),
            pick([address] * 12 + [None, "", " \n", "n/a"]),
            pick(SPENDS),
        )

    def _files(self) -> list[tuple]:
        pick = self._pick

        def field(value: str | None) -> str:
            if value is None:
                return ""
            needs_quotes = not value or any(
                character in value for character in ',"\r\n'
            )
            return (
                '"' + value.replace('"', '""') + '"'
                if needs_quotes or pick([0, 0, 1])
                else value
            )

        def csv(rows: list[tuple]) -> str:
            end = pick(["\n", "\r\n"])
            text = end.join(",".join(map(field, row)) for row in rows) + pick(
                [end, end, ""]
            )
            return text + pick([""] * 9 + ['"cut off', "a,b\n", "\n"])

        def addresses() -> str:
            header = pick([("id", "address", "spend"), ("a\nb",)])
            return csv([header, *(self._address_row() for _ in range(pick([0, 3, 9])))])

        def cities() -> str:
            return csv(
                [
                    (name,)
                    for name in self._random.choices(
                        [*CITIES, "Scotland", "England", "Newtown"], k=9
                    )
                ]
            )

        def agents() -> str:
            lines = [
                "x" * 60,
                "\xa0" + "😀" * 60 + "\x1f",
                "y" * 59,
                " # " + "z" * 70,
                "autoMobile" + "q" * 60,
                "",
            ]
            return pick(["\n", "\r\n", "\r"]).join(
                self._random.choices(lines, k=pick([1, 6]))
            )

        makers = [addresses] * 20 + [cities] * 10 + [agents] * 6
        files = [
            (f"{make.__name__}_{n}.csv", make.__name__, self._moment(), make())
            for n, make in enumerate(makers)
        ]
        files.append(
            (
                "cities_new.csv",
                "cities",
                at(),
                "Farmoor\nScotland\n\nNewtown*\nAshford\n",
            )
        )
        files += [
            (f"again_{name}", kind, self._moment(), content)
            for name, kind, _, content in files[:2]
        ]
        return files + [
            (f"{kind}_empty.csv", kind, at(), "")
            for kind in ("addresses", "cities", "agents", "notes")
        ]

    def _searches(self) -> list[tuple]:
        pick = self._pick
        return [
            (
                search_id,
                pick(
                    ["Nurse"] * 8
                    + [" Nurse\u3000", "C++ *dév~ 😀", "a&b=c 10", "  ", "", None]
                ),
                pick(
                    ["Ashford"] * 6
                    + [f"Town {search_id}"] * 6
                    + ["\x1fSt. Ives/N", None]
                ),
                pick([None] * 8 + [0, 100, 101, -1]),
                pick([None] * 8 + ["ALL", "DAY", "MONTH", "week"]),
                pick([None] * 4 + ["ALL", "ONSITE", "HYBRID", "REMOTE", "ON-SITE"]),
                pick([None] * 8 + [[], [], [None]]),
            )
            for search_id in range(80)
        ]

    def _overrides(self) -> tuple:
        pick = self._pick
        texts = [None, "", " padded ", "50%"]
        options = pick([None, "ALL", "WEEK", "day"]), pick([None, "ALL", "REMOTE", ""])
        return (
            pick(texts),
            pick(texts),
            pick([None, 0, 500, -3]),
            pick([None, 0, 20, -10]),
            *options,
        )

    def _card(self) -> str:
        pick = self._pick
        job = pick(JOBS)
        return card(
            job,
            pick(
                [
                    "Nurse",
                    "NURSE",
                    f"C++ &amp; C# {job}",
                    f"C++ &amp; C# {job}",
                    "Lead Café Cook",
                    "",
                    None,
                ]
            ),
            pick(["Acme", "Acme", "acme", f"Firm {job}", f"Firm {job}", "", None]),
            pick(
                [
                    "Ashford, Kent",
                    " ashford ",
                    "Port_Lyn",
                    "Port Lyn",
                    ", Kent",
                    "",
                    None,
                ]
            ),
            pick([f"/view/{job}?a=1&amp;b=2", " /x ", None]),
        ) + pick([""] * 25 + HTML_NOISE)

    def _result_html(self) -> str | None:
        html = page(
            *(self._card() for _ in range(self._pick([0, 2, 3, 4, 5]))),
            offers=self._pick(COUNTS),
        )
        return self._pick(
            [html] * 12
            + [
                html.removesuffix("</ul>") + "<li cla",
                html * 2,
                "<p>Sign in</p>",
                "",
                None,
            ]
        )

    def _responses(self, searches: list[tuple]) -> list[tuple]:
        pick = self._pick
        urls = {"", "no-slash", "a/b", "https://Bare.example.com"}
        for _, title, location, distance, recency, mode, _ in searches:
            pairs = {
                "keywords": (title or "").strip(),
                "location": (location or "").strip(),
            }
            pairs["distance"] = 10 if distance is None else distance
            codes = {
                "f_TPR": RECENCY_CODES.get(recency),
                "f_WT": WORK_MODE_CODES.get(mode),
            }
            query = urlencode(
                pairs | {key: code for key, code in codes.items() if code}
            )
            urls.add(f"{JOB_SITE.search}?{query}")
            urls.update(
                f"{JOB_SITE.paged}?{query}{PAGING_PARAMETERS}{n}"
                for n in (0, 5, 10, "010", 20, 40)
            )
        urls.update(f"{JOB_SITE.detail}/{job}" for job in JOBS)
        urls.update(f"https://files.example.org/exports/{n}" for n in range(10))
        statuses = (
            [200] * 9
            + [429] * 5
            + [204, 304, 399, 400, 404, 500, 501, 599, 600, 999, None]
        )
        return [
            (
                url,
                attempt,
                self._request_time(),
                pick(statuses),
                pick([None, 5, 900]),
                self._result_html(),
            )
            for url in sorted(urls)
            for attempt in range(8)
            if self._random.random() < 0.7
        ]

    def _request_time(self):
        return at(
            seconds=30 * self._random.randrange(150), microseconds=self._pick([0, 0, 1])
        )

    def _stored_page(self, page_id: int) -> tuple:
        pick = self._pick
        search_id = pick([1, 1, 1, 1, 999, *range(8)])
        offset = pick([None] * 6 + [0, 10, 10, 20, 5, -10])
        return (
            page_id,
            search_id,
            pick(range(5)),
            offset,
            self._moment(),
            self._moment(),
            self._result_html(),
        )

    def _similar_pages(self) -> list[tuple]:
        htmls = (page(*map(card, range(1000, 1000 + jobs))) for jobs in (4, 5, 5, 6, 9))
        return [
            (number, number, 0, 0, at(), at(), html)
            for number, html in enumerate(htmls, 200)
        ]

    def _advert(self, advert_id: int) -> tuple:
        pay = self._pick(
            [
                "£30,000 a year",
                "£12.50-£14/HOUR",
                "€40k per year",
                "$1 or £1 a day",
                "good",
                "",
            ]
        )
        html = (
            f'<h2>{self._pick(["Senior ", ""])}Cook</h2><span class="pay">{pay}</span>'
        )
        terms = [
            "Permanent",
            "not a temporary, a fixed-term",
            "<li>PART time",
            "2 to 4 years in",
            "lead level",
        ]
        html += f'<div class="description"><p>{terms[advert_id % 5]} {advert_id}-month contract'
        return (
            advert_id,
            self._pick(JOBS[1:20]),
            self._moment(),
            self._pick([None, "", *[html] * 6]),
        )

    def _feed_card(self, card_id: int) -> tuple:
        companies = [
            None,
            "",
            " ",
            "😀",
            "A",
            "ACME Ltd",
            "Amce",
            "Firm 101",
            "Oak & Ash",
            "Oak and Ahs",
            "x" * 3000,
        ]
        return (
            card_id,
            self._pick(companies),
            self._pick([None, "", ", Kent", "ASHFORD", "Greater Ashford Area"]),
        )

    def _detail_pages(self) -> list[tuple]:
        items = [
            "<li>Tidy</li>",
            "<li> TIDY\n</li>",
            "<li></li>",
            "<li>Knows <b>C#</b></li>",
            "<li>3+ years",
        ]
        keys = sorted({(self._pick(JOBS[1:20]), self._moment()) for _ in range(40)})
        return [
            (*key, self._pick([None, *["".join(self._random.choices(items, k=3))] * 4]))
            for key in keys
        ]
