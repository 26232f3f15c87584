"""Edge-case tests for the column expressions."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from plumbline.functions import dates, links, numbers, paths, text


def assert_function_results(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame(list(enumerate(cases)), f"place int, value {input_type}")
    results = dict(df.select("place", function(F.col("value"))).collect())
    assert {value: results[index] for index, value in enumerate(cases)} == cases


def test_trim_removes_only_unicode_whitespace(spark):
    cases = {"\t a b\u00a0\n": "a b", "\u3000": "", "\u200ba": "\u200ba", None: None}
    cases |= {f"a{space}": "a" for space in text.WHITE_SPACE} | {
        "~à": "~à",
        "a": "a",
        "": "",
    }
    assert_function_results(spark, text.trimmed, cases)
    assert_function_results(spark, lambda _: text.trimmed("value"), cases)


def test_resource_list_removes_allocations_blanks_and_duplicates(spark):
    cases = {"Ana[50%]; Bia ;Ana;;[10%]": ["Ana", "Bia"], "": [], None: None}
    assert_function_results(spark, text.resource_list, cases)


def test_number_parses_only_finite_decimal_literals(spark):
    valid_cases = {"\u00a0 45\t": 45.0, "-.5": -0.5, "5.": 5.0, "+1E2": 100.0}
    invalid_inputs = [
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x1p1",
        "7,5",
        "85%",
        "1.2.3",
        ".",
        "\uff11",
        "",
        None,
    ]
    assert_function_results(
        spark, numbers.number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_progress_infers_scale(spark):
    cases = {
        "100%": 1.0,
        "1%": 1.0,
        "0,5": 0.5,
        " 50 % ": 0.5,
        "150%": 1.5,
        "-5%": -5.0,
        "nan": None,
    }
    assert_function_results(spark, numbers.progress, cases)


def test_progress_accepts_explicit_scale(spark):
    assert_function_results(
        spark,
        lambda value: numbers.progress(value, 100),
        {"1": 0.01, "100%": 1.0, "x": None},
    )


def test_rounds_half_to_even(spark):
    assert_function_results(
        spark, numbers.nearest_whole, {2.5: 2, 3.5: 4, -2.5: -2, 1e300: None}, "double"
    )
    cases = {0.0625: 6.2, 1.0: 100.0, 1.2: 1.2, 18.75: 18.8, None: 0.0}
    assert_function_results(spark, numbers.guessed_percent, cases, "double")


def test_parses_schedule_dates(spark):
    valid_cases = {
        "Qua 10/06/26": date(2026, 6, 10),
        "1/6/26": date(2026, 6, 1),
        "1/1/69": date(1969, 1, 1),
        "29/02/96": date(1996, 2, 29),
        "29/02/00": date(2000, 2, 29),
        "31/12/68": date(2068, 12, 31),
    }
    invalid_inputs = [
        "ND",
        "31/02/26",
        "0/1/26",
        "10/06/2026",
        "10/06/26 ",
        "10/06/26\n",
        "10/06/26 08:00",
        "",
        None,
    ]
    assert_function_results(
        spark, dates.schedule_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_sunday_maps_to_current_week_end_and_next_sprint_end(spark):
    wednesday = date(2026, 6, 10)
    sunday = date(2026, 6, 14)
    assert_function_results(
        spark, dates.sprint_end, {wednesday: sunday, sunday: date(2026, 6, 21)}, "date"
    )
    assert_function_results(
        spark, dates.week_end, {wednesday: sunday, sunday: sunday}, "date"
    )


def test_timestamps_convert_to_utc_dates(spark):
    cases = {
        datetime(2026, 6, 10, 0, 30, tzinfo=timezone.utc): date(2026, 6, 10),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    assert_function_results(spark, dates.utc_date, cases, "timestamp")


def test_extracts_first_date_and_revision_from_file_name(spark):
    cases = {
        "saida/01-01-2020/r 02-06-2026 03-06-2026.xlsx": date(2026, 6, 2),
        "saida/P/r 31-02-2026 03-06-2026.xlsx": None,
        "saida/01-01-2020/r.xlsx": None,
    }
    assert_function_results(spark, paths.file_date, cases)
    assert_function_results(
        spark, paths.revision, {"r_R10.xlsx": 10, "r_R2 (1).xlsx": 0, "r.xlsx": 0}
    )


def test_dependency_links_convert_to_start_offsets(spark):
    cases = {
        "": 5.0,
        "TI+2 dias": 7.0,
        "II-1,5 dias": -1.5,
        "TT": 2.0,
        "IT+1": -2.0,
        " II": 5.0,
    }
    assert_function_results(
        spark,
        lambda suffix: links.min_start_offset(suffix, F.lit(5.0), F.lit(3.0)),
        cases,
    )
    assert_function_results(
        spark, links.duration, {"2,5 dias": 2.5, "3 dias?": 3.0, "-1": 0.0, None: 0.0}
    )
