from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from loadwright.functions import temporal
from tests.support import evaluate

EPOCH = datetime(1970, 1, 1)
SKIPPED = datetime(2022, 3, 13, 2, 30)
REPEATED = datetime(2022, 11, 6, 1, 30)
TIMES = st.lists(
    st.datetimes(datetime(1960, 1, 1), datetime(2025, 1, 1)), min_size=50, max_size=50
)


def test_parse_datetime_requires_exact_format(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-01-13T10:00:00",
        "2024-01-13 24:00:00",
        "2024-01-13",
    ]
    invalid += [
        "2024-01-13 10:00:00.5",
        " 2024-01-13 10:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    actual = evaluate(
        spark, temporal.parse_datetime(col("x")), "string", [str(SKIPPED), *invalid]
    )
    assert actual == [SKIPPED] + [None] * len(invalid)


def test_parse_leading_datetime_ignores_suffix(spark):
    texts = [
        "2024-01-13",
        "2024-01-13 10:00:00+05:00",
        "2024-01-13T10:00:00",
        "13/01/2024",
        "",
    ]
    actual = evaluate(spark, temporal.parse_leading_datetime(col("x")), "string", texts)
    assert actual == [
        datetime(2024, 1, 13),
        datetime(2024, 1, 13, 10),
        None,
        None,
        None,
    ]


def test_parse_utc_time_preserves_microseconds_and_requires_z_suffix(spark):
    texts = [
        "2022-03-13T02:30:00.123456789Z",
        "2022-03-13T02:30:00Z",
        "2022-03-13T02:30:00",
    ]
    actual = evaluate(spark, temporal.parse_utc_time(col("x")), "string", texts)
    assert actual == [SKIPPED.replace(microsecond=123456), SKIPPED, None]


@given(TIMES)
@example(times=[SKIPPED, REPEATED, EPOCH - timedelta(microseconds=1)])
def test_timestamp_arithmetic_matches_python(spark, times):
    time_col = col("x")
    hour = timedelta(hours=1)
    reference_time = datetime(2000, 1, 1, 12)
    derived = struct(
        temporal.days_between(time_col, temporal.timestamp_ntz_literal(reference_time)),
        temporal.time_to_epoch(time_col),
        temporal.floor_time(time_col, hour),
        temporal.subtract_one_day(time_col),
        temporal.format_datetime(time_col),
        temporal.format_date(time_col, "yyyyMMdd"),
        temporal.timestamp_to_utc_ntz(temporal.utc_ntz_to_timestamp(time_col)),
    )
    actual = [
        tuple(row.values()) for row in evaluate(spark, derived, "timestamp_ntz", times)
    ]
    assert actual == [
        (
            (reference_time - t).days,
            (t - EPOCH) // timedelta(seconds=1),
            t - (t - EPOCH) % hour,
            t - timedelta(days=1),
            f"{t:%Y-%m-%d %H:%M:%S}",
            f"{t:%Y%m%d}",
            t,
        )
        for t in times
    ]


@given(TIMES)
@example(times=[SKIPPED, REPEATED])
def test_convert_timezone_matches_python(spark, times):
    to_utc = temporal.convert_timezone(col("x"), "America/New_York", "UTC")
    local_times = [
        time.replace(tzinfo=ZoneInfo("America/New_York"), fold=0) for time in times
    ]
    expected = [
        time.astimezone(timezone.utc).replace(tzinfo=None) for time in local_times
    ]
    assert evaluate(spark, to_utc, "timestamp_ntz", times) == expected


def test_convert_timezone_is_noop_for_empty_target(spark):
    converted = temporal.convert_timezone(
        temporal.timestamp_ntz_literal(EPOCH), "UTC", col("x")
    )
    actual = evaluate(spark, converted, "string", ["", "Asia/Kolkata", None])
    assert actual == [EPOCH, datetime(1970, 1, 1, 5, 30), None]


def test_only_iana_timezone_names_are_valid(spark):
    names = [
        "Europe/London",
        "UTC",
        "EST",
        "Eastern",
        "PST",
        "+01:00",
        "europe/london",
        "",
        None,
    ]
    actual = evaluate(spark, temporal.valid_timezone_or_null(col("x")), "string", names)
    assert actual == names[:3] + [None] * 6


def test_epoch_to_time_infers_unit_from_length(spark):
    epochs = [
        1_700_000_000,
        1_700_000_000_123,
        -100_000_000,
        170_000_000,
        2**63 - 1,
        None,
    ]
    assert evaluate(spark, temporal.epoch_to_time(col("x")), "bigint", epochs) == [
        datetime(2023, 11, 14, 22, 13, 20),
        datetime(2023, 11, 14, 22, 13, 20, 123_000),
        EPOCH - timedelta(seconds=100_000_000),
        *[None] * 3,
    ]


def test_epoch_round_trips_in_non_utc_timezone(spark):
    local_time = temporal.epoch_to_time(col("x"), "Asia/Kolkata")
    round_trip = struct(
        local_time.alias("time"),
        temporal.time_to_epoch(local_time, "Asia/Kolkata").alias("back"),
    )
    assert evaluate(spark, round_trip, "int", [1_700_000_000]) == [
        {"time": datetime(2023, 11, 15, 3, 43, 20), "back": 1_700_000_000}
    ]


def test_date_window_applies_offset_and_lookback(spark):
    window = array(*temporal.date_window(col("x"), offset=-1, rollback=13))
    actual = evaluate(spark, window, "timestamp_ntz", [datetime(2024, 4, 1, 23)])
    assert actual == [[date(2024, 3, 18), date(2024, 3, 31)]]
