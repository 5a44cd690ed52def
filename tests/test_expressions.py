"""Example-based and fuzz tests for the column expressions."""

import random

import pytest
from pyspark.sql import functions as F

from sqlinlay.functions import alignment, declarations, formula, names, sql_text, text
from tests import made_up
from tests.brute_force import text as brute_force


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def generate_random_strings(fragments, max_fragments, n=4000):
    rng = random.Random(7)
    return [
        made_up.join_random_fragments(rng, fragments, max_fragments) for _ in range(n)
    ]


def assert_matches_reference(
    spark, expression, reference_fn, values, data_type="string"
):
    for value, actual in zip(values, evaluate(spark, expression, values, data_type)):
        assert actual == reference_fn(value), repr(value)


def assert_examples(spark, expression, examples):
    assert_matches_reference(spark, expression, examples.get, list(examples))


@pytest.fixture(scope="module")
def sqls():
    return generate_random_strings(made_up.SQL_FRAGMENTS, 25)


def test_extraction_examples(spark):
    call = formula.calls(F.concat(F.lit("// Value.NativeQuery"), "value"))[0]
    examples = {
        '(s, "SELECT 1", null)': "SELECT 1",
        '(s, "SELECT 1")': "SELECT 1",
        '(Db(a, b), "SELECT f(x, y)", null)': "SELECT f(x, y)",
        '(s, "SELECT ""Id"" FROM t", null)': 'SELECT "Id" FROM t',
        '(s, "#(lf)SELECT#(tab)1#(lf)", null)': "SELECT\t1",
        '(s, "SELECT#(cr,lf)1", null)': "SELECT#(cr,lf)1",
        '(s, "SELECT a FROM " & tbl, null)': "SELECT a FROM {{tbl}}",
        '(s, "SELECT " & F(a & "x"), null)': 'SELECT {{F(a & "x")}}',
        "(s, q, null)": "{{q}}",
        '(Src{[A="x",B="y"]}[Data], "SELECT 1", null)': "SELECT 1",
        r"(s, \"SELECT 1\", null)": r"{{\"SELECT 1\"}}",
        '(s, "", null)': "found",
        "(s)": "no_argument",
        '(s, "SELECT 1': "malformed",
        '(s, "SELECT 1"]': "malformed",
        "(" * 500 + ")" * 499 + ', "SELECT 1")': "SELECT 1",
    }
    assert_examples(spark, F.coalesce(call.sql_text, call.status), examples)


def test_call_parsing_on_random_input(spark):
    def to_call_struct(call):
        position = formula.argument_position("value", call.call_idx, call.offset)
        return F.struct(
            call.status, position, call.arg_len, call.sql_text, call.placeholders
        )

    def reference_calls(value):
        return [
            (
                c["status"],
                c["arg_pos"],
                c["arg_len"],
                c["sql"] or None,
                c["arg_pos"] and c["slots"],
            )
            for c in brute_force.calls(value)
        ]

    parsed_calls = F.transform(formula.calls("value"), to_call_struct)
    assert_matches_reference(
        spark,
        parsed_calls,
        reference_calls,
        generate_random_strings(made_up.FORMULA_FRAGMENTS, 16),
    )


def test_long_input_is_not_truncated(spark):
    sql = "SELECT " + "\"a\", 'b' /* c */, {{d}} -- e\n, " * 8000 + "last FROM t"
    assert_matches_reference(
        spark, sql_text.canonical("value"), brute_force.canonical, [sql]
    )
    assert_matches_reference(
        spark, sql_text.house_style("value"), brute_force.house_style, [sql]
    )
    assert evaluate(spark, sql_text.sources("value"), [sql]) == [["t"]]
    assert evaluate(
        spark, formula.only_call("value").sql_text, [made_up.model_text(sql)]
    ) == [sql]


def test_parses_file_with_thousands_of_calls(spark):
    sqls = [f"SELECT {number}" for number in range(5000)]
    body = "".join(map(made_up.model_text, sqls))
    assert evaluate(spark, formula.calls("value").sql_text, [body]) == [sqls]


def test_is_read_query_examples(spark):
    examples = {
        "With c AS (SELECT 1) SELECT * FROM c": True,
        "/* c */ select 1": True,
        "-- c\nSELECT a\nFROM t": True,
        "-- c\nINSERT INTO t\nSELECT 1": False,
        "/* SELECT 1": False,
        "(SELECT 1)": False,
        "{{q}}": False,
        "without": False,
    }
    assert_examples(spark, sql_text.is_read_query("value"), examples)


def test_file_name_and_key_examples(spark):
    file_name = names.query_file_name(F.concat("value", F.lit(".tmdl")))
    examples = {
        "Order Totals": ("order_totals.sql", "order_totals", "order_totals"),
        "_Measures": ("measures.sql", "measures", "measures"),
        "a__b": ("a__b.sql", "a_b", "a_b"),
        "sales_2": ("sales_2.sql", "sales", "sales"),
        "Sales 2024": ("sales_2024.sql", "sales_2024", "sales"),
        "Café": ("café.sql", "caf", "caf"),
        "売上": ("売上.sql", "", ""),
    }
    assert_examples(
        spark,
        F.struct(file_name, names.name_key("value"), names.query_key(file_name)),
        examples,
    )


def test_canonical_examples(spark):
    examples = {
        "SELECT a , b\nFROM t": "select a,b from t",
        "SELECT SUM( x ) AS y;": "select sum(x)as y;",
        "SELECT 'A  b', \"Id\", a - b": "select 'A  b',\"Id\",a - b",
        "SELECT {{ Id }}": "select {{Id}}",
        "SELECT 1 -- It's  \n , 2": "select 1 -- it's\n,2",
        "SELECT \"a'B'c\"": "select \"a'B'c\"",
        None: None,
    }
    assert_examples(spark, sql_text.canonical("value"), examples)


def test_canonical_form_on_random_input(spark, sqls):
    assert_matches_reference(
        spark, sql_text.canonical("value"), brute_force.canonical, sqls
    )


def test_first_word_on_random_input(spark, sqls):
    assert_matches_reference(
        spark, sql_text.first_word("value"), brute_force.first_word, sqls
    )


def test_formatting_on_random_input(spark, sqls):
    def reference_format(sql):
        try:
            return brute_force.house_style(sql)
        except ValueError:
            return None

    assert_matches_reference(
        spark, sql_text.house_style("value"), reference_format, sqls
    )


def test_formatting_preserves_canonical_form_and_is_idempotent(spark, sqls):
    formatted = sql_text.house_style("value")
    same_canonical_form = sql_text.canonical(formatted) == sql_text.canonical("value")
    assert False not in evaluate(
        spark,
        same_canonical_form & (sql_text.house_style(formatted) == formatted),
        sqls,
    )


@pytest.mark.parametrize("fenced", [False, True])
def test_encoding_on_random_input(spark, sqls, fenced):
    placeholders = ["F(x)", "L{0}", 'G("a\\E$1")', "H({{p}})"]
    encode = formula.fenced_string if fenced else formula.inline_string
    values = sqls + ["{{" + f" {placeholder}" + '}}"' for placeholder in placeholders]
    encoded = encode(formula.string_body("value", F.lit(placeholders)))
    assert_matches_reference(
        spark,
        encoded,
        lambda sql: brute_force.encode(sql, fenced, placeholders),
        values,
    )


def test_source_extraction_and_renaming_on_random_input(spark, sqls):
    def reference_sources(sql):
        return [span[0] for span in brute_force.find_source_spans(sql)]

    renames = {"core.parcels": "core.packages", "t": "$1.u", "{{p}}": "v"}
    assert_matches_reference(spark, sql_text.sources("value"), reference_sources, sqls)
    renamed = sql_text.rename_sources("value", renames)
    assert_matches_reference(
        spark, renamed, lambda sql: brute_force.rename(sql, renames), sqls
    )


def test_placeholder_binding_on_random_input(spark, sqls):
    bindings = {"p": "{{Q}} $1\\", "Q": None}
    bindings_col = F.map_from_arrays(
        F.lit(list(bindings)), F.lit(list(bindings.values()))
    )
    bound_sql = sql_text.fill_placeholders("value", bindings_col)
    assert_matches_reference(
        spark, bound_sql, lambda sql: brute_force.bind(sql, bindings), sqls
    )


def test_aliases_on_random_input(spark):
    sorted_aliases = F.sort_array(names.aliases(F.lit("r/Stem_7.m"), "value"))
    values = generate_random_strings(made_up.NAME_FRAGMENTS, 12)
    assert_matches_reference(
        spark,
        sorted_aliases,
        lambda body: sorted(brute_force.aliases("Stem_7.m", body)),
        values,
    )


def test_parameter_parsing_and_retargeting_on_random_input(spark):
    def reference_parameters(body):
        return [
            (name, *declaration[:2])
            for name, declaration in brute_force.parse_parameters(body).items()
        ]

    bodies = generate_random_strings(made_up.PARAMETER_FRAGMENTS, 14)
    assert_matches_reference(
        spark, declarations.parameters("value"), reference_parameters, bodies
    )

    url = 'a"\nexpression database = "$1'
    database = "\\b"
    template = declarations.connection_template("value")
    rendered = declarations.render_connection_template(
        template, F.lit(url), F.lit(database)
    )
    assert_matches_reference(
        spark, rendered, lambda body: brute_force.retarget(body, url, database), bodies
    )


def test_lenient_decoding_drops_only_invalid_bytes(spark):
    # Simulate corrupt UTF-8: stray, truncated, overlong and surrogate sequences between valid ones.
    single_bytes = b"a%rp\x00\x80\xbf\xbd\xc0\xc3\xe0\xed\xa0\xef\xf0\x90\xf4\xff"
    fragments = [bytes([byte]) for byte in single_bytes] + [
        char.encode() for char in "é😀\ufffd\ufeff"
    ]
    rng = random.Random(7)
    contents = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20000)
    ]
    decoded = text.decode_utf8_lenient("value")
    assert_matches_reference(
        spark, decoded, lambda data: data.decode(errors="ignore"), contents, "binary"
    )


def test_alignment_is_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(2000):
        old, new = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        matches = [
            (i, j) for i, j in enumerate(alignment.align(old, new)) if j is not None
        ]
        assert all(old[i] == new[j] for i, j in matches)
        assert [j for _, j in matches] == sorted({j for _, j in matches})
        assert len(matches) == brute_force.lcs_length(old, new)
