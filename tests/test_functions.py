from datetime import date, datetime
from fractions import Fraction
from math import floor

import pytest

from noticemart.functions import dates, domain, formats, numbers, text
from noticemart.settings import DEFAULT_SETTINGS
from tests.tables import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each ``(*inputs, expected)`` case."""

    def assert_expression(schema, expression, *cases):
        input_df = make_df(spark, schema, *(case[:-1] for case in cases))
        assert [value for (value,) in input_df.select(expression).collect()] == [
            case[-1] for case in cases
        ]

    return assert_expression


def test_name_normalization_trims_only_trailing_spaces(check):
    check(
        "x string",
        text.normalize_name_or_unknown("x"),
        (" ÉA  ", " éa"),
        ("a\t", "a\t"),
        ("", ""),
        (None, "unknown"),
    )


def test_title_case_capitalizes_after_any_non_letter(check):
    cases = [
        ("côte d'OR-été", "Côte D'Or-Été"),
        ("a1b  c", "A1B  C"),
        ("星a 😀b", "星a 😀B"),
        ("", ""),
        (None, None),
    ]
    check("x string", text.title_case("x"), *cases, ("𠮷abc 𐐨bc", "𠮷abc 𐐀bc"))


def test_display_case_applies_overrides(check):
    check(
        "x string",
        text.display_case("x", {"us": "US"}),
        ("new LAND", "New land"),
        ("Us ", "US"),
        (None, None),
    )
    check("x string", text.display_case("x", {}), ("us", "Us"))


def test_url_host_preserves_ports_and_non_http_schemes(check):
    cases = [
        ("HTTPS://A.test:81/x/y", "a.test:81"),
        ("udp://a.test/x", "udp://a.test"),
        ("magnet:?x", "magnet:?x"),
    ]
    check("x string", text.url_host("x"), *cases)


def test_domain_suffixes_are_stripped_in_one_pass(check):
    check(
        "x string",
        text.clean_domain("x"),
        ("a_cyberlocker.b_Cy", "a.b"),
        ("a__ugccy", "a_cy"),
        ("a_CY", "a_CY"),
    )
    check(
        "x string",
        text.short_domain("x"),
        ("www.a.co.test", "a.co"),
        ("a.test", "a.test"),
        (None, None),
    )


def test_text_between_uses_first_opening_delimiter(check):
    check(
        "x string",
        text.text_between("x", "{(", ")"),
        ("a){(b\nc) {(d)", "b\nc"),
        ("{()", ""),
        ("{(b", None),
        ("b)", None),
    )


def test_elapsed_time_is_truncated_toward_zero(check):
    start = "2016-01-01 00:02:00"
    cases = [
        (start, "2016-01-01 00:03:20", 1),
        (start, "2016-01-01 00:00:40", -1),
        (start, "2016-01-01 00:02:59.9", 0),
    ]
    check(
        "a timestamp_ntz, b timestamp_ntz",
        dates.minutes_between("a", "b"),
        *cases,
        (start, None, None),
    )


def test_time_functions_are_independent_of_session_time_zone(configure, check):
    dst_gap_time = "2016-03-13 02:30:00"
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    check(
        "x string", dates.time_text(dates.parse_time("x")), (dst_gap_time, dst_gap_time)
    )
    check("x timestamp_ntz", dates.epoch_seconds("x"), (dst_gap_time, 1457836200))
    check(
        "x timestamp_ntz",
        dates.business_day("x", -8),
        ("2016-03-13 08:00", date(2016, 3, 13)),
    )
    check(
        "x bigint",
        dates.date_from_epoch_seconds("x"),
        (1457836200, date(2016, 3, 13)),
        (-1, date(1969, 12, 31)),
        (2**62, None),
    )


def test_parsers_accept_only_valid_timestamps_and_integers(check):
    invalid_values = [
        "0000-00-00 00:00:00",
        "2015-02-29 00:00:00",
        "2016-1-1 00:00:00",
        "2016-01-01",
        "2016-01-01 00:00:00\r",
    ]
    leap_day_case = ("2016-02-29 23:59:59", datetime(2016, 2, 29, 23, 59, 59))
    check(
        "x string",
        dates.parse_time("x"),
        leap_day_case,
        *((value, None) for value in invalid_values),
    )
    invalid_values = ["", "+1", " 1", "1\r", "1.0", "٣", str(2**63)]
    check(
        "x string",
        numbers.parse_whole_number("x"),
        (str(-(2**63)), -(2**63)),
        ("007", 7),
        *((x, None) for x in invalid_values),
    )


def test_rounded_ratio_is_exact(check):
    def round_half_away_from_zero(value: Fraction) -> int:
        return floor(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1)

    pairs = [
        (a, b)
        for a in (-7, -5, -1, 0, 1, 5, 2**62 + 1, 2**63 - 1)
        for b in (-4, -2, 2, 3, 2**63 - 1)
    ]
    cases = [(a, b, round_half_away_from_zero(Fraction(a, b))) for a, b in pairs]
    check(
        "a bigint, b bigint",
        numbers.rounded_ratio("a", "b"),
        *cases,
        (1, 0, None),
        (None, 1, None),
    )


def test_bucket_upper_bounds_are_exclusive(spark):
    values_df = make_df(spark, "x int", (-1,), (9,), (10,), (19,), (20,), (None,))
    assert tuple(
        values_df.agg(
            *numbers.bucket_counts("x", {"low": 10, "mid": 20, "high": None})
        ).first()
    ) == (2, 2, 1)


def test_display_formats(check):
    check(
        "x bigint",
        formats.format_thousands("x"),
        (1234567, "1,234,567"),
        (-1000, "-1,000"),
        (0, "0"),
        (None, None),
    )
    check(
        "a int, b int",
        formats.format_percentage("a", "b"),
        (3, 40, "7.50%"),
        (1, 800, "0.13%"),
        (0, 5, "0.00%"),
        (0, 0, None),
    )
    check(
        "x bigint",
        formats.format_duration("x"),
        (59, "00:00:59"),
        (360_061, "100:01:01"),
        (-1, None),
        (None, None),
    )
    check("x bigint", formats.zero_as_blank("x"), (0, "-"), (12, "12"))


def test_match_status_uses_first_matching_condition(check):
    check(
        "takeoff_time timestamp_ntz, count_send_notice int, "
        "is_in_takedown_queue string, is_content_rule_applied string",
        domain.match_status(),
        ("2016-01-01", 0, "false", "true", "Removed"),
        (None, 0, "false", "true", "Active"),
        (None, 2, "true", "true", "sent-Not Removed"),
        (None, 0, "true", "true", "in_queue"),
        (None, None, "false", "true", "Filtered"),
        (None, None, None, None, ""),
    )


def test_title_stays_active_for_one_day_after_stop_time(check):
    check(
        "is_valid string, tracking_setting_id int, start_at timestamp_ntz, stop_at timestamp_ntz",
        domain.title_status(dates.timestamp(datetime(2016, 3, 2))),
        ("delete", 0, None, None, "Deleted"),
        ("true", 0, None, None, "Inactive"),
        ("true", 1, None, "2016-03-01", "Inactive"),
        ("true", 1, "2016-03-02", "2016-03-01 00:00:01", "Active"),
        ("true", 1, "2016-03-02 00:00:01", None, "Requested"),
        (None, None, None, None, "Active"),
    )


def test_first_configured_brand_takes_precedence(check):
    check(
        "x string",
        domain.alert_scheme_brand("x", DEFAULT_SETTINGS),
        ("m&q halvix", "halvix"),
        ("a brumera", "quillex"),
        ("a", None),
    )
