import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from editatlas.functions import text
from editatlas.functions.revisions import epoch_hour, month_of, seconds_between
from editatlas.literals import small_table


def evaluate_column(spark, column, cases, sql_type="string"):
    df = small_table(spark, [(value,) for value in cases], f"value {sql_type}")
    return dict(df.select("value", column).collect())


def test_wiki_name(spark):
    cases = {"ab": "abwiki", "ab-cd-ef": "ab_cd_efwiki", " Aé𐌱": "_A__wiki", "": "wiki"}
    assert evaluate_column(spark, text.wiki_name("value"), cases) == cases


def test_parse_formatted_count(spark):
    cases = {" 1,234,567 ": 1234567, "0": 0, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(["", "--", "-1", "1 2", "1.5", "9" * 19, "12\n", "١", None])
    assert evaluate_column(spark, text.parse_formatted_count("value"), cases) == cases


def test_size_pretty(spark):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        20000 * 1024**4: "20000 TB",
    }
    assert evaluate_column(spark, text.size_pretty("value"), cases, "bigint") == cases


# Synthetic fragments of valid and deliberately malformed UTF-8.
BYTE_FRAGMENTS = [
    b"a",
    b"~",
    b"0",
    b"1",
    "é€𐌱�".encode(),
    b"\xef\xbf",
    b"\xbd",
    b"\xe2",
    b"\x82",
]
BYTE_FRAGMENTS += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x90", b"\xf4\x90", b"\xff"]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), min_size=50))
def test_strip_invalid_utf8_drops_only_invalid_bytes(spark, lines):
    df = small_table(spark, [(line.hex(),) for line in lines], "digits string")
    decoded = df.select(text.strip_invalid_utf8("unhex(digits)")).collect()
    assert [row[0] for row in decoded] == [
        line.decode(errors="ignore") for line in lines
    ]


def test_timestamp_ntz_ignores_daylight_saving(spark):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    timestamps = [("2018-03-11T02:30:00Z", "2018-03-11T03:30:00Z")]
    parsed_df = small_table(spark, timestamps, "a string, b string").selectExpr(
        f"{text.parse_as('a', 'timestamp_ntz')} AS ts",
        f"{text.parse_as('b', 'timestamp_ntz')} b",
    )
    row = parsed_df.select(
        "ts", seconds_between("ts", "b"), month_of(), epoch_hour() % 24
    ).first()
    assert tuple(row) == (dt.datetime(2018, 3, 11, 2, 30), 3600, dt.date(2018, 3, 1), 2)
