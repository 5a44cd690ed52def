"""Edge-case test data. All of it is synthetic, including the malformed and corrupted text."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sqlinlay.sources.tables import SCHEMAS

FIRST_ID = 1_000_000

SQL_FRAGMENTS = [
    *"select SELECT With as AS from FROM Join on where group by order limit union fromage".split(),
    *"a B t x_1 core.parcels Core.Calendar é İ ſelect 売上 😀 42".split(),
    *"' \" '' 'Lit' \"Id\" -- /* */ {{ }} { } {{p}} {{Q}} {{F(x)}} #(lf) $1 \\".split(),
    *", ( ) = <> + / - * ; .".split(),
    *[" "] * 14,
    *["\n", "\n", "\r\n", "\r", "\t", "\xa0", "\x1f", " ", "\x85", "\ufeff"],
    *["{{ p }}", " as (", " from ", " join ", "\U00020000", "'a  b\n c'"],
]
FORMULA_FRAGMENTS = [
    *["Value.NativeQuery(", "Value.NativeQuery(s, ", "Value.NativeQuery"] * 2,
    *[
        '"SELECT 1"',
        '"a ""b"" (,"',
        '""',
        '"#(lf)x#(tab)#(cr,lf)"',
        '"',
        "F(x)",
        'G(a & "&", b)',
    ],
    *[
        " & ",
        " & ",
        "&",
        " ",
        "\n",
        "\xa0",
        "p",
        "😀",
        "L{0}",
        "[a=1,b=2]",
        "//",
        '\\"',
    ],
    *[",", ", null)", ", null)", ")", ")", "(", "[", "]", "{", "}"],
    'D((([{(a & ")", b)}] & c)))',
]
PARAMETER_FRAGMENTS = [
    *['expression url = "host"', 'expression database = "db"', '\texpression  p="a""b"']
    * 3,
    *[
        "expression url = 5",
        'expression database = "open""',
        'expression q = ""',
        "expression P =",
    ],
    *[
        '// expression url = "old"',
        'expression url_2 = "x"',
        " meta [a=1]",
        "😀",
        "\r",
        '"',
    ],
    *["\n"] * 14,
]
NAME_FRAGMENTS = [
    *[
        "table",
        "Table ",
        "QUERY\n",
        "name:",
        "name: ",
        "stable ",
        "étable ",
        " ",
        "\n",
        "\r",
    ],
    *["'", '"', ">", "Lane Mix", "a_2", "_٣", "b", "売上", "\u212a", "-"],
    *["İ", "\U00020000", "😀"],
]

FOLDERS = [
    "A/A.SemanticModel/definition/tables",
    "A/A.SemanticModel/definition/tables",
    "A/A.SemanticModel/old/Inner.SemanticModel",
    "A b/Model/tables",
    "A b/Model/tables/a",
    "A b/Model/tables/a b",
    "A b",
    "Plain/SemanticModel/tables",
    "Twins/X.SemanticModel",
    "Twins/Y.SemanticModel",
    "_Deep/.v1/100% & more/Model/tables",
    "Loose/tables",
    "Top.SemanticModel/definition",
]
REPORT_DIRS = [
    "A",
    "A",
    "A/A.SemanticModel/old",
    "A b",
    "Plain",
    "Twins",
    "Loose",
    "Nowhere",
    "",
]
REPORT_DIRS += ["_Deep/.v1/100% & more"]
STEMS = ["Sales", "Sales 2024", "sales_2", "Lane Mix", "Lane-Mix", "_Measures"]
STEMS += ["Café", "Cafe\u0301", "売上", "😀", "a.b", 'Say "hi"', "b", "expressions"]
SUFFIXES = [".tmdl", ".tmdl", ".TMDL", ".m", ".pq", ".json", ".txt"]
QUERY_FILES = [
    "sales",
    "sales_2",
    "sales_10",
    "sales_2024",
    "lane_mix",
    "measures",
    "café",
    "売上",
]
QUERY_FILES += ["", "a_b", "b", "b_3", "cafe", "say_hi", "expressions", "gone"]
QUERY_FILES += ["old/sales", "queries/b"]
STATEMENTS = [
    "SELECT a FROM core.parcels",
    "select  a\nfrom CORE.PARCELS",
    "SELECT a FROM core.parcels WHERE b = '{{p}}' AND c > {{Q}} LIMIT {{F(x)}}",
    "-- it's a note\n"
    'WITH t AS (SELECT 1 FROM core.calendar) SELECT * FROM t JOIN "My T" ON 1 = 1',
    "SELECT 'two\nlines' FROM {{q}}.t WHERE {{P}} = {{url}}",
    "SELECT a,\r\nb FROM mart.lanes",
    "DELETE FROM core.parcels",
]


def join_random_fragments(rng, fragments, max_fragments):
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


def model_text(sql, name="T", fenced=False):
    """Return the text of a model file that embeds the given SQL."""
    literal = sql.replace('"', '""').replace("{{", '" & ').replace("}}", ' & "')
    literal = literal.replace("\r", "#(cr)").replace("\n", "\n" if fenced else "#(lf)")
    call = f'Value.NativeQuery(Db(url, database), "{literal}", null)'
    source = f"```\n\t\t{call}\n\t\t```" if fenced else call
    return f"table '{name}'\n\tsource = {source}\n"


def generate_edge_case_tables(seed):
    """Generate rows per table from small pools of names, texts and timestamps to force collisions."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_time():
        step = choice(
            [timedelta(minutes=30), timedelta(hours=12), timedelta(microseconds=1)]
        )
        return datetime(2026, 2, 15) + step * rng.randint(-4, 4)

    def random_sql():
        return choice(
            [choice(STATEMENTS)] * 6
            + [join_random_fragments(rng, SQL_FRAGMENTS, 12)] * 2
            + ["", None]
        )

    def random_model_text(path):
        table_text = model_text(
            choice(STATEMENTS), choice(STEMS), fenced=rng.random() < 0.3
        )
        content = choice(
            [table_text] * 6
            + [
                table_text * 2,
                join_random_fragments(rng, FORMULA_FRAGMENTS, 8),
                table_text[:-20],
                "",
            ]
        )
        if path.endswith("/definition/expressions.tmdl"):
            content = (
                join_random_fragments(rng, PARAMETER_FRAGMENTS, 30) + "\n" + content
            )
        table_refs = "".join(
            f'#"{choice(STEMS)}" ' for _ in range(choice([0, 0, 0, 1, 2]))
        )
        return None if rng.random() < 0.05 else f"// 😀 {table_refs}\n{content}"

    def encode_with_noise(content):
        data = content and content.replace("\n", choice(["\n", "\r\n", "\r"])).encode()
        offset = rng.randint(0, len(data or b""))
        noise = choice([b""] * 4 + [b"\xff", b"\xe2\x82", "\ufffd%r".encode()])
        return (
            None
            if content is None
            else (data or b"")[:offset] + noise + (data or b"")[offset:]
        )

    def sample_paths(paths, n):
        return rng.sample(sorted(paths), min(n, len(paths)))

    def get_report(path):
        return path.partition("/")[0]

    model_paths = {
        f"{choice(FOLDERS)}/{choice(STEMS)}{choice(SUFFIXES)}" for _ in range(110)
    }
    model_paths |= {"A/.m", "Bare/File.SemanticModel", "Solo/Model/tables/b.m"}
    model_paths |= {"Odd/Model/tables", "Odd/x.m"}
    model_roots = ["A/A", "A/A.SemanticModel/old/Inner", "Twins/X", "Twins/Y", "Top"]
    parameter_paths = [
        f"{root}.SemanticModel/definition/expressions.tmdl" for root in model_roots
    ]
    raw_query_paths = (
        f"{choice(REPORT_DIRS)}/queries/{choice(QUERY_FILES)}.sql" for _ in range(150)
    )
    query_paths = {path.removeprefix("/") for path in raw_query_paths}
    query_paths |= {
        "Bare/queries/b.sql",
        "Solo/queries/stale.sql",
        "Solo/queries/old/b.sql",
    }
    active_model_paths = sample_paths(model_paths, 40)
    active_query_paths = sample_paths(query_paths, 25)

    def make_query_row(path):
        report_dir = f"/{path}".rpartition("/queries/")[0][1:]
        return (
            path,
            get_report(path),
            report_dir,
            path.rpartition("/")[2],
            random_sql(),
            None,
        )

    def make_event_row(event_id):
        path = choice(active_model_paths)
        deleted = rng.random() < 0.2
        author = choice([1, 2, None])
        content = None if deleted else random_model_text(path)
        return (
            event_id,
            get_report(path),
            path,
            deleted,
            content,
            author,
            random_time(),
            random_time(),
        )

    def make_revision_row(revision_id):
        path = choice(active_query_paths)
        deleted = rng.random() < 0.2
        parent_id = choice(
            [
                None,
                revision_id - 1,
                revision_id - 1,
                revision_id - 1,
                revision_id + rng.randint(-200, 5),
            ]
        )
        parent_id = {FIRST_ID: FIRST_ID + 1, FIRST_ID + 1: FIRST_ID}.get(
            revision_id, parent_id
        )
        content = None if deleted else random_sql()
        author = choice([1, 2, None])
        return (
            revision_id,
            parent_id,
            get_report(path),
            path,
            deleted,
            content,
            author,
            random_time(),
            random_time(),
        )

    def make_run_row(run_id):
        path = choice(active_query_paths)
        status = choice(["ok", "ok", "failed", "cancelled", "OK", None])
        env_and_db = choice(["DEV", "dev"]), choice(["db", None])
        duration = choice([None, -1, 0, 7, 900])
        return (
            run_id,
            get_report(path),
            path,
            *env_and_db,
            status,
            duration,
            random_time(),
            random_time(),
        )

    def make_target_row(target_id):
        name = choice(
            ["A", "A", "Twins", "Top.SemanticModel", "Locked", "Loose", "a", " ", None]
        )
        url = choice(
            ["host", "host", 'x"$1\\', 'a\nexpression database = "b"', "\xa0", None]
        )
        env = choice(["DEV", "../up"])
        db_name = choice(["db", "db ", ""])
        return target_id, name, env, url, db_name, choice([random_time(), None])

    def generate_with_duplicates(make_row, n):
        rows = [make_row(FIRST_ID + i) for i in range(n)]
        return rows + rng.sample(rows, n // 5)

    dir_paths = [
        "A",
        "Empty/E.SemanticModel",
        "Hollow/Model/tables",
        "A b/Model/tables/Dir.tmdl",
    ]
    locked_files = {
        "Locked/L.SemanticModel/definition/expressions.tmdl": None,
        "Locked/L.SemanticModel/t.m": model_text("SELECT {{p}}"),
    }
    stored_paths = (
        sample_paths(model_paths - set(parameter_paths), 95) + parameter_paths
    )
    return {
        "report_files": [
            (p, get_report(p), False, random_model_text(p), random_time())
            for p in stored_paths
        ]
        + [
            (p, get_report(p), False, content, None)
            for p, content in locked_files.items()
        ]
        + [(p, get_report(p), True, None, None) for p in dir_paths],
        "query_files": [make_query_row(path) for path in sample_paths(query_paths, 90)],
        "upload_files": [
            (p, encode_with_noise(random_model_text(p)), random_time())
            for p in sample_paths(model_paths, 45)
        ]
        + [
            (p, encode_with_noise(random_sql()), random_time())
            for p in sample_paths(query_paths, 60) + ["A/queries/B.SQL", "A/x.sql"]
        ],
        "deploy_targets": generate_with_duplicates(make_target_row, 60),
        "file_events": generate_with_duplicates(make_event_row, 90),
        "query_revisions": generate_with_duplicates(make_revision_row, 120),
        "refresh_runs": generate_with_duplicates(make_run_row, 150),
        "link_reviews": [
            (
                FIRST_ID + n,
                choice(active_query_paths),
                choice(active_model_paths),
                None,
                datetime(2026, 3, 1),
            )
            for n in range(20)
        ],
    }


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int):
    """Write the sample tables with the edge-case rows appended."""
    edge_case_tables = generate_edge_case_tables(seed)
    for name in SCHEMAS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [
            dict(zip(sample.column_names, row))
            for row in edge_case_tables.get(name, [])
        ]
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
