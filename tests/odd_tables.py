"""Generate small input tables, far dirtier than real data, by randomly sampling hand-picked edge cases.

All data here, including the malformed lines and corrupted markup, is synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockmark.sources.tables import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMESTAMPS = [
    datetime(2025, 2, 20, 23, 59, 59, 999999, UTC) + timedelta(hours=77 * step)
    for step in range(6)
]

IDS = ["7", "7", "7", "07", "8", "9", "", None]
DISTRICTS = [
    "Centro",
    "Centro",
    "centro",
    "Úrsimo",
    "U\N{COMBINING ACUTE ACCENT}rsimo",
    "a|b",
    "🚲",
    "",
    None,
]
STATUSES = ["libre", "ocupado"] * 4 + ["Libre", " libre", "", None]
COUNTS = [
    "0",
    "3",
    "12",
    "25",
    "40",
    " 12 ",
    "\t5\n",
    "+5",
    ".5",
    "5.",
    "007",
    "1e2",
    "3.7",
    "-0",
    "-3",
    "-0.5",
]
COUNTS += [
    "",
    "NaN",
    "inf",
    "true",
    "1d",
    "1_0",
    "0x1A",
    "3,5",
    "1e30",
    "٣",
    f"{NBSP}4",
    None,
]
DOCKS = [None, 0, -1, *[3, 12] * 4]

DROP_NAMES = [
    "estaciones_20250220.json",
    "estaciones_20250220_v2.json",
    "estaciones_20250221 (1).json",
    "estaciones_20250221+norte.json",
    "x_estaciones_202502221230.json",
    "estaciones_2025_estaciones_20250222.json",
    "estaciones_20250230.json",
    "Estaciones_20250220.json",
    "año 100%25 [a]{b}*=#?.json",
    "_estaciones_20250221.json",
    ".estaciones_20250222.json",
    "part-1.json",
    "estaciones_20250220.JSON",
    "estaciones_20250220.json.tmp",
    "old/estaciones_20250220.json",
    "day=1/estaciones_20250220.json",
    "nested.json/estaciones_20250220.json",
]
JSON_MEMBERS = {
    '"id"': ['"7"', "7", '"07"', '"8"', "7.0", '""', "null", "[1, 2]"],
    '"barrio"': [
        '"Centro"',
        '"Úrsimo"',
        '"' + "\\u" + '00darsimo"',
        '"a\\"b\\\\"',
        '""',
        "null",
        '{"n": 1.50}',
    ],
    '"estado"': ['"libre"', '"ocupado"'] * 4 + ['"Libre"', "1", "null"],
    '"slots_libres"': [
        *["0", "3", "12", "25", '" 12 "', "1e2", "3.70", "-0"],
        *["-3", "NaN", '"NaN"', "true", "[4]", "1E400"],
    ],
}
JSON_EXTRAS = [
    '"bateria": 80',
    '"Bateria": 1.10',
    '"operador": "Norte"',
    '"Estado": "libre"',
    '"position": -0.0',
    '"nota": "ver: {\\"id\\": [1.0]}, fin"',
    '"nota": null',
    '"sensor": { "id" : "s 1", "t": [1e0, {"x": "] }"}], "ok": false }',
    '"a.b`c": "dotted"',
    '"": "nameless"',
    '"_rank": 1',
    '"run_date": "soon"',
    '"_source_file": "forged.json"',
    '"extraction_date": "1999-01-01"',
    '"id": "9"',
    '"' + "\\u" + '0069d": "9"',
    '"slots_libres": null',
]
BROKEN_LINES = [None, "", " \t", "{}", "42", "null"]
BROKEN_LINES += [
    '"fin"',
    "NaN",
    "[{}]",
    "{'id': '7'}",
    '{"id": 07}',
    "[1], [2]",
    "{} ]",
]

FOLDERS = ["", "", "a/", "a/b/", "a/b/c d/", "a/b/c-d/"]
FOLDERS += ["e & f/", "tags/", "tags/t/", "a/tags/", "index/", "a/private/"]
IGNORED_FOLDERS = ["private/", "templates/", ".trash/", "a/.hidden/"]
NOTE_NAMES = ["index", "_index", "Hub", "hub", "my note", "my-note"]
NOTE_NAMES += [f"my{NBSP}note", "¿qué?", "50%", "A+B", "v1.2", "t", "u (1)"]
RARE_NAMES = [f"rare{number}" for number in range(16)]
ASSET_NAMES = [
    "pic.png",
    "my pic.PNG",
    "clip.ogg",
    "doc.pdf",
    "Hub.html",
    "data.csv",
    "loud.MD",
    "README",
    ".env",
]
HEADERS = [
    *[""] * 6,
    "---\n---\n",
    "---\n# only a comment\n---\n",
    "---\ntitle: never closed\n",
    "--- \ntitle: not a header\n---\n",
    "---\n- a list\n---\n",
    "---\njust text\n---\n",
    "---\ndraft: true\ntitle: [unclosed\n---\n",
    "---\ntitle: 2024\ntags: t, t/u ,, x y,2024\nalias: old, ./near, ../../../far\n---\n",
    "---\ntitle: ''\ntags:\ntag: [t/u/v, null, true, 1.5, '', I&D, t/u/v, [x]]\npermalink: p/a b\n---\n",
    "---\ntitle: yes\ndraft: 'True'\npublish: TRUE\nenableToc: 'false'\naliases: [Hub, x/my note, old]\n---\n",
    "---\ndraft: True\naliases: only in draft\ntags: [drafted]\n---\n",
    "---\ndraft: 'true'\npublish: yes\n---\n",
    "---\ndraft: [true]\nnested:\n  draft: true\n  title: inner\nenableToc: false\ncover: c.png\nimage: ~\n---\n",
    "---\ncreated: ''\ndate: 2024-02-29\ndescription: ''\ncssclass: wide, dark\n---\n",
    "---\ndate: 2023-02-29\nlastmod: 2024-05-06T07:08\npublishDate: 2024-05-06 07:08:09.123456789-03:30\n---\n",
    "---\ncreated: 1970-01-01\nupdated: soon\npublished: 2024-05-06T07:08Z\ndescription: |\n  two\n  lines\n---\n",
    (
        '+++\ntitle = "Toml"\ntags = ["t", 7, false]\ndraft = false\n'
        'publish = "true"\nmodified = "2024-01-02 25:00"\n+++\n'
    ),
    "+++\ndraft = true\n+++\n",
    "+++\ntitle = unquoted\n+++\n",
]
LINE_STARTS = [""] * 12 + ["# ", "## ", "#### ", "####### ", "> ", "> > "]
LINE_STARTS += ["- ", "  * ", "12. ", "- [ ] ", "\t1. [X] ", "- [] "]
WHOLE_LINES = [
    *["", "", " ", NBSP, "---", "^alone"],
    *["^B1", "text ^b1", "- item ^b1  ", "```", "```mermaid ", "```mermaid x", "```sh"],
    *["# A", "## A", "## A 1", "### *Ñu* `x`!", "#### A", "## ", "# ¿?"],
    *[
        "> [!note]",
        "> [!TLDR|wide]- Title ",
        ">>[!my-kind]+",
        "> > > [!faq] -x",
        "> [!bad name]",
    ],
    *[
        "## Part {#p1} {#p2}",
        '{{< figure src="pic.png" >}}',
        '[see]({{< relref "Hub.md" >}}) and {{x}}',
    ],
    *[
        "\\\\(a\\_1\\\\) b\\_2 $c\\_3$",
        "\\begin{equation}",
        "x\\_y \\end{equation}",
        "\\\\[",
        "\\\\]",
    ],
]
PHRASES = [
    *["word", "Ünïcode 地図", f"a{WIDE_SPACE}b", f"a{LINE_SEPARATOR}# b"],
    *["3 < 5 & \"q\" 'r'", "|", "%%", "%%[[Hub]] #no%%"],
    *["#t", "#t/u/", "#Ñu🚲", "#2024", "#12/3"],
    *["n#4", "#index", "#a//b", f"{NBSP}#no", "https://x.org/p?q=1", "(http://y.org)"],
    *[
        "**bold**",
        "*it*",
        "__u__",
        "==mark==",
        "~~gone~~",
        "^^hi^^",
        "`[[Hub]] #no **c** ->`",
        "**a `b` c**",
    ],
    *[
        "->",
        "<--",
        "==>",
        "<=>",
        "--->",
        "{{TODO}}",
        "{{[[DONE]]}}",
        "{{TODOS}}",
        "[[>]]  ",
        "[[a#b#c]]",
        "[x](a b)",
    ],
    *["[e](https://x.org#top)", "[](mailto:a@x.org)"],
    *["![v](https://x.org/watch?v=12345678901&t=1)", "![](x://y?list=)"],
    *["![[pic.png|side view|200x90]]", "![[my pic.PNG| 320]]"],
    *["![[clip.ogg|5]]", "![a](clip.ogg)", "![[http://x.org/a.png|9]]"],
]
TARGETS = ["", "Hub", "Hub.md", "hub", "my note", "my%20note"]
TARGETS += ["a/", "/", "..", "./t", "../t", "a//b/../index", "_index"]
TARGETS += ["old", "only in draft", "¿qué?", "%C2%BFqu%C3%A9", "%FF"]
TARGETS += ["50%", "A+B", "v1.2", "doc.pdf", "nowhere", "a/b/Hub"]
ANCHORS = [""] * 6 + ["#A", "#a-1", "#Ñu-x", "#^b1", "#^B1", "#^alone", "#", "#gone"]

PAGE_NAMES = [
    "index",
    "index",
    "Hub",
    "hub",
    "item-2",
    "item-10",
    "tags",
    "é+(x)~'!",
    "🚲",
    "～",
    *"abcdefgh",
]
TITLES = ["index", "Ítem 2", "item 10", "item 02", "Item 2", "item"]
TITLES += ["", " padded ", 'a-b <c> & "d"', "Éxito", "9" * 30, "🚲", "～"]
PAGE_TAGS = ["t", "t", "T", "t/u", "t/u/v", "t/index", "x y", "ñ", "", None]
PAGE_WORDS = ["ruta", "Rutas.", "RUTA,", "tarta", "ñu", "Ñandú."]
PAGE_WORDS += ["(a+b)", "&amp;", "地図", "$1\\", ".", "fin...", "x" * 160]
SEARCHES = [None, "", " ", "ru", "RUTA", "ruta  ru", "ta ru", "t ta ñ"]
SEARCHES += ["Ñ", "(", "(a+", "$1\\", "&amp;", "地", "x" * 20, "zz"]
SEARCHES += ["item 1", f"ru{NBSP}fin", "#", "# ", "#t", "#T/U"]
SEARCHES += ["#u", " #t", "#t ru", "#T  ru ta", "#t/u item", "#x y", f"#x{NBSP}y"]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    """Write every input table into ``folder``."""
    rng = Random(seed)
    files = _generate_vault_files(rng)
    pages = _generate_site_pages(rng)
    tables = {
        "drop_lines": _generate_drop_lines(rng),
        "station_readings": _generate_station_readings(rng),
        "bronze_history": _generate_bronze_history(rng),
        "vault_files": files,
        "vault_commits": [
            (f"c{n}", rng.choice(files)[0], rng.choice([EPOCH, *TIMESTAMPS]))
            for n in range(120)
        ],
        "vault_changes": _generate_vault_changes(rng, files),
        "site_pages": pages,
        "search_requests": list(enumerate([*SEARCHES, "ru"])),
        "graph_requests": _generate_graph_requests(rng, pages),
        "pages": _generate_web_pages(rng),
        "station_register": [
            (station_id, rng.choice(DISTRICTS), docks)
            for station_id, docks in enumerate(DOCKS)
        ],
        "station_observations": _generate_station_observations(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return folder


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    history_columns = "id barrio estado slots_libres operador extraction_date _ingest_ts _source_file _batch_id ingest_date"
    schema_ddl = SCHEMAS.get(name) or ", ".join(
        f"{column} string" for column in history_columns.split()
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet")


def _generate_drop_lines(rng):
    def make_line():
        members = [
            f"{name}: {rng.choice(values)}"
            for name, values in JSON_MEMBERS.items()
            if rng.random() < 0.95
        ]
        members += rng.sample(JSON_EXTRAS, rng.choice([0, 0, 1, 3]))
        if rng.random() < 0.4:
            rng.shuffle(members)
        text = "{" + rng.choice([", ", ",", " ,\t"]).join(members) + "}"
        corrupted_lines = [
            f" {text}\r",
            text[:-4],
            text + text,
            text + ",",
            text[:-1] + ",}",
            f"{text},{text}",
            *BROKEN_LINES,
        ]
        return text if rng.random() < 0.8 else rng.choice(corrupted_lines)

    line_numbers = rng.sample(range(900), 900)
    return [
        (3 * number, rng.choice(DROP_NAMES), rng.choice(TIMESTAMPS), make_line())
        for number in line_numbers
    ]


def _generate_station_readings(rng):
    def make_reading(seq):
        station_id = rng.choice([*IDS, str(rng.randrange(20, 32))])
        payload = (
            station_id,
            rng.choice(DISTRICTS),
            rng.choice(STATUSES),
            rng.choice(COUNTS),
        )
        day = date(2025, 2, 10) + timedelta(days=rng.randrange(22))
        return (
            seq,
            *payload,
            day,
            rng.choice(TIMESTAMPS[:3]),
            rng.choice(["a.json", "🚲", "～"]),
            f"run{seq % 3}",
        )

    return [make_reading(seq) for seq in rng.sample(range(-200_000, 200_000), 1500)]


def _generate_station_observations(rng):
    def make_observation(seq):
        station_id = rng.choice([7, 7, None, *range(13)])
        observed_at = datetime(2024, 11, 1, tzinfo=UTC) + timedelta(
            minutes=90 * rng.randrange(100)
        )
        return (
            seq,
            station_id,
            rng.choice([observed_at] * 20 + [None]),
            rng.choice(STATUSES),
            rng.choice(COUNTS),
        )

    return [make_observation(seq) for seq in rng.sample(range(9000), 2500)]


def _generate_bronze_history(rng):
    timestamps = [
        "2025-02-24 04:59:59.999999+00:00",
        "2025-02-21 06:00:00+00:00",
        "2025-04-01 08:00:00+02:00",
    ]
    timestamps += ["2025-04-02 00:00:00.5-05:00", "2025-02-30 06:00:00+00:00", "NaT"]
    dates = [
        "2025-02-19",
        "2025-02-20",
        "2025-02-21",
        "2025-04-01",
        "2025-02-30",
        "nan",
        "",
    ]
    column_values = [
        [*values, "nan", "None"]
        for values in (IDS, DISTRICTS, STATUSES, COUNTS, ["Sur", None])
    ]
    rows = [
        tuple(
            map(
                rng.choice,
                [*column_values, dates, timestamps, DROP_NAMES[:3], ["old"], dates],
            )
        )
        for _ in range(150)
    ]
    return rows + rows[:10]


def _generate_note_path(rng):
    folder = rng.choice(IGNORED_FOLDERS if rng.random() < 0.05 else FOLDERS)
    return folder + (
        rng.choice(ASSET_NAMES)
        if rng.random() < 0.15
        else f"{rng.choice(NOTE_NAMES)}.md"
    )


def _generate_note_body(rng):
    def make_phrase():
        target = rng.choice([*TARGETS, *RARE_NAMES]) + rng.choice(ANCHORS)
        links = [
            f"[[{target}]]",
            f"[[ {target} \\| label|2 ]]",
            f"[label]({target.replace(' ', '%20')})",
        ]
        return (
            rng.choice(PHRASES)
            if rng.random() < 0.7
            else "!" * (rng.random() < 0.3) + rng.choice(links)
        )

    def make_line():
        prose = rng.choice(LINE_STARTS) + " ".join(
            make_phrase() for _ in range(rng.randint(1, 4))
        )
        return rng.choice(WHOLE_LINES) if rng.random() < 0.6 else prose

    text = rng.choice(HEADERS) + "\n".join(
        make_line() for _ in range(rng.randrange(24))
    )
    return rng.choice(
        [text] * 12
        + [text.replace("\n", "\r\n"), f"{WIDE_SPACE}\n{text}\n{NBSP}", None, ""]
    )


def _generate_vault_files(rng):
    paths = {_generate_note_path(rng) for _ in range(160)}
    paths |= {f"{rng.choice(FOLDERS)}{name}.md" for name in RARE_NAMES[:12]}
    timestamps = [None, EPOCH, *TIMESTAMPS]
    return [
        (
            path,
            _generate_note_body(rng),
            rng.choice(timestamps),
            rng.choice(timestamps[1:]),
        )
        for path in sorted(paths)
    ]


def _generate_vault_changes(rng, files):
    def make_event(seq):
        new_path = (
            f"{rng.choice(['new/', 'new/deep/', 'a/'])}{rng.choice(RARE_NAMES)}.md"
        )
        path = rng.choice(
            [
                rng.choice(files)[0],
                rng.choice(files)[0],
                _generate_note_path(rng),
                new_path,
                "a/Hub.md",
            ]
        )
        change_type = rng.choice(["add", "change", "delete"])
        return (
            seq,
            path,
            change_type,
            None if change_type == "delete" else _generate_note_body(rng),
            rng.choice(TIMESTAMPS),
        )

    events = [make_event(seq) for seq in rng.sample(range(150), 150)]
    folder_deletes = [
        (200 + index, row[0], "delete", None, None)
        for index, row in enumerate(files)
        if row[0].startswith("a/tags/")
    ]
    return events + events[:15] + folder_deletes


def _generate_site_pages(rng):
    slugs = sorted(
        {
            rng.choice(FOLDERS).replace(" ", "-") + rng.choice(PAGE_NAMES)
            for _ in range(130)
        }
    )
    nodes = [slug.removesuffix("index") or "/" for slug in slugs]

    def make_page(slug):
        targets = [*nodes, *nodes[:2] * 30, "gone", "index", "tags/t", None]
        links = rng.choices(targets, k=rng.choice([0, 0, 1, 2, 6]))
        words = rng.choices(
            PAGE_WORDS, k=rng.choice([0, 1, 3, 29, 30, 31, 32, 61, 150])
        )
        text = "".join(
            word + rng.choice([" ", " ", " ", "\n ", NBSP, WIDE_SPACE])
            for word in words
        )
        description = rng.choice(
            [
                None,
                None,
                "",
                " ",
                f"see{NBSP}https://x.org/a?b=1 & <http://y.org?z> ]]>",
            ]
        )
        tags = rng.choices(PAGE_TAGS, k=rng.choice([0, 1, 3]))
        text = rng.choice([text, text.strip(), f" {text}"])
        modified_at = rng.choice(
            [
                None,
                None,
                datetime(1969, 7, 20, 20, 17, 40, 123999, UTC),
                *TIMESTAMPS[:3],
            ]
        )
        return (
            slug,
            f"{slug.replace('-', ' ')}.md",
            rng.choice(TITLES),
            description,
            tags,
            links,
            text,
            modified_at,
        )

    chained_pages = [
        (
            f"x/y/z/{i}",
            f"x/y/z/{i}.md",
            f"step {i}",
            None,
            [],
            [f"x/y/z/{i + 1}"],
            "",
            None,
        )
        for i in range(12)
    ]
    return [make_page(slug) for slug in slugs] + chained_pages


def _generate_graph_requests(rng, pages):
    requests = [(rng.choice(pages)[0], hops) for hops in (None, 0, 1, 1, 2, 3, -1)]
    requests += [
        (None, 1),
        (None, -1),
        ("unknown", 2),
        ("unknown", -5),
        ("tags/t", 1),
        ("tags/t/index", 1),
        ("index", 2),
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(
            [*requests, ("x/y/z/3", 4), ("x/y/z/3", 4), ("x/y/z/3", 1)]
        )
    ]


def _generate_web_pages(rng):
    fragments = [
        *[
            "<!DOCTYPE html>",
            "<title>A &amp; B</title>",
            "<P>",
            "</p>",
            "<br/>",
            "<b>",
            '<div title="a > b">',
            "text",
        ],
        *["<!-- <a href='no'> -->", "<SCRIPT>if (a<b) x='<a href=no></p>'</script >"],
        *["<style>p>a{}</STYLE>", " 3 < 5 "],
        *[
            "&copy;",
            "&amp ",
            "&amp;amp;",
            "&#39;",
            "&#x1F6B2;",
            "&nbsp;",
            "&unknown;",
            " https://x.org/a?b=1 ",
            '"',
        ],
        *[
            '<a href="/a?b=1&amp;c=2">',
            "<A class=x HREF='#top'>",
            "<a href=mailto:a@x.org>",
            "<a name=x>",
            "<a href>",
        ],
        *[
            '<a data-href="no" title=\'href="no"\' href = " é " href="second">',
            '<abbr href="no">',
            '<a src="no">',
        ],
        *[
            '<img alt="a>b" src="p.png"/>',
            "<video src=//x.org/v.mp4></video>",
            '<audio\nsrc="">',
            '<img srcset="no">',
        ],
    ]
    documents = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(40))]
    return [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(documents)
    ]
