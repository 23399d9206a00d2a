"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.ids import parse_numeric_id, hash64
from cartlake.functions.json_text import parse_object_as_map, parse_object
from cartlake.functions.lateness import lateness_columns
from cartlake.functions.measures import distinct_estimate
from cartlake.functions.times import parse_date, parse_time
from cartlake.sources.inputs import USER_EVENTS
from cartlake.sources.local_rows import create_local_df
from tests.support import NOON, event, make_df, collect_sorted_tuples, values

# Synthetic inputs that a lenient parser might accept as JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    '[{"n": 1}]',
    '{"n": 1',
    '{"n": 1}}',
    '{"n": 1} trailing',
    '{"n": 1}{"n": 2}',
    '{"n": 1}, {"n": 2}',
    '{"n": 1,}',
    "{'n': 1}",
    '{"n": NaN}',
    '{"n": "wrong type", "cut',
    '{"n": 1},null]} junk',
    '{"n": 1},null] junk',
    '{"n": 1},{}],"other":[{}',
    '{}],"pair":[{"n": 1}',
]


def evaluate(spark, expression, inputs) -> dict:
    df = create_local_df(spark, zip(inputs), "text string")
    return dict(
        zip(inputs, values(df.withColumn("result", expression), "result"), strict=True)
    )


def test_parse_numeric_id_returns_integer_or_null(spark):
    valid = {
        "42": 42,
        "0042": 42,
        " 42 ": 42,
        "-1": -1,
        "0" * 30 + "7": 7,
        str(2**40): 2**40,
    }
    invalid = dict.fromkeys(
        [None, "", "guest", "sku-42", "4 2", "4.0", "1e3", "42\n", str(2**63)]
    )
    expected = valid | invalid
    assert evaluate(spark, parse_numeric_id("text"), expected) == expected


def test_parse_time_defaults_to_utc_without_offset(spark):
    noon_inputs = [
        "2025-02-10 12:00:00",
        "2025-02-10T12:00:00Z",
        "2025-02-10T14:00+02:00",
    ]
    noon_inputs += [
        "20250210T120000Z",
        "20250210T1330+0130",
        "2025-02-10T12",
        "2025-02-10T13+01",
    ]
    invalid = [
        None,
        "2025",
        "now",
        "2025-02-30 12:00:00",
        "2025-02-10 25:00:00",
        "10/02/2025",
    ]
    invalid += ["2025-02-10 12:00", "2025-02-10T120000", "20250210"]
    expected = dict.fromkeys(noon_inputs, NOON) | dict.fromkeys(invalid)
    expected["2025-02-10T06:30:00.25-05:30"] = datetime(
        2025, 2, 10, 12, 0, 0, 250_000, UTC
    )
    expected["2025-02-10T12:00:00,5Z"] = datetime(2025, 2, 10, 12, 0, 0, 500_000, UTC)
    expected["2025-02-10"] = datetime(2025, 2, 10, tzinfo=UTC)
    assert evaluate(spark, parse_time(F.col("text")), expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2025-02-29", "2025-2-1", "2025-02-10 12:00:00", " 2025-02-10", ""]
    )
    assert evaluate(spark, parse_date(F.col("text")), expected) == expected


def test_only_well_formed_json_objects_are_parsed(spark):
    expected = dict.fromkeys(INVALID_JSON_OBJECTS, False) | dict.fromkeys(
        ["{}", ' {"n": 1}\n'], True
    )
    parsed = parse_object(F.col("text"), StructType.fromDDL("n int"))
    assert evaluate(spark, parsed.isNotNull(), expected) == expected
    assert (
        evaluate(spark, parse_object_as_map(F.col("text")).isNotNull(), expected)
        == expected
    )


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"n": "7", "s": "a"}': {"n": None, "s": "a"},
        '{"n": 7.5, "s": 42}': {"n": None, "s": "42"},
        '{"n": 2147483648, "s": true}': {"n": None, "s": "true"},
        '{"n": {"s": "inner"}, "s": [1, {"k": 2}]}': {"n": None, "s": '[1,{"k":2}]'},
        '{"n": [1], "S": "a", "s": ""}': {"n": None, "s": ""},
        '{"n": 1, "n": 2, "s": "\\u00e9\\n"}': {"n": 2, "s": "é\n"},
    }
    parsed = parse_object(F.col("text"), StructType.fromDDL("n int, s string"))
    assert evaluate(spark, parsed, expected) == expected


def test_lateness_thresholds_are_inclusive_with_second_precision(spark):
    second = timedelta(seconds=1)
    expected = {
        timedelta(hours=-3): ("On-time", 100),
        timedelta(hours=1, microseconds=999_999): ("On-time", 100),
        timedelta(hours=1) + second: ("Slightly Late", 90),
        timedelta(hours=6): ("Slightly Late", 90),
        timedelta(hours=6) + second: ("Late", 75),
        timedelta(hours=24): ("Late", 75),
        timedelta(hours=48): ("Very Late", 50),
        timedelta(hours=48) + second: ("Too Late", 0),
    }
    events_df = make_df(spark, USER_EVENTS, [event(late=delay) for delay in expected])
    scored_df = events_df.withColumns(lateness_columns())
    actual = scored_df.select("late_data_category", "data_quality_score").collect()
    assert actual == list(expected.values())


def test_hash64_distinguishes_null_positions(spark):
    df = create_local_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(hash64("a", "b")).distinct().count() == 2


def test_distinct_estimate_counts_empty_strings_but_not_nulls(spark):
    df = create_local_df(spark, zip(["", "", "a", None]), "text string")
    assert collect_sorted_tuples(df.agg(distinct_estimate(F.col("text")))) == [(2,)]
