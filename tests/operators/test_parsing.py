"""Tests for the CSV export parser, using synthetic malformed lines."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from tests.support import tiny_shop
from tests.support.compare import sorted_tuples
from tillwise import schemas
from tillwise.operators import parsing
from tillwise.operators.frames import create_local_df
from tillwise.schemas import ORDER_FIELDS

VALID_LINE = tiny_shop.LINES[1]


def line(**overrides: str) -> str:
    return ",".join(
        {**dict(zip(ORDER_FIELDS, VALID_LINE.split(","))), **overrides}.values()
    )


def parse(spark, texts: list[str]) -> list:
    lines_df = create_local_df(
        spark, [(n, "a.csv", t) for n, t in enumerate(texts)], schemas.EXPORT_LINES
    )
    return sorted(parsing.parse_lines(lines_df.repartition(2)).collect())


STATUS_CASES = {
    "plain": (VALID_LINE, "ok"),
    "all quoted": (",".join(f'"{field}"' for field in VALID_LINE.split(",")), "ok"),
    "leap day": (line(order_date="2024-02-29"), "ok"),
    "largest numbers": (line(quantity="-2147483648", net_amount="9999999999.99"), "ok"),
    "empty": ("", "skipped"),
    "header": (parsing.EXPECTED_HEADER, "skipped"),
    "one space": (" ", "shape"),
    "cut off": (VALID_LINE[:30], "shape"),
    "extra field": (VALID_LINE + ",", "shape"),
    "open quote": (line(product_name='"Lantern'), "shape"),
    "text after a closing quote": (line(product_name='"Lantern"s'), "shape"),
    "text after an empty quote": (line(product_name='""s'), "shape"),
    "shape before missing": (line(region="", product_name='"Lantern'), "shape"),
    "empty first field": (line(order_id=""), "missing"),
    "empty last field": (line(net_amount=""), "missing"),
    "empty quoted field": (line(region='""'), "missing"),
    "missing before type": (line(region="", quantity="two"), "missing"),
    "header in capitals": (parsing.EXPECTED_HEADER.upper(), "type"),
    "impossible date": (line(order_date="2023-02-29"), "type"),
    "short date": (line(order_date="2024-1-5"), "type"),
    "year zero": (line(order_date="0000-01-01"), "type"),
    "date with a time": (line(order_date="2024-01-05 00:00:00"), "type"),
    "decimal comma": (line(net_amount='"41,30"'), "type"),
    "currency sign": (line(net_amount="$18.5"), "type"),
    "plus sign": (line(quantity="+1"), "type"),
    "exponent": (line(net_amount="1e2"), "type"),
    "three decimals": (line(net_amount="1.005"), "type"),
    "bare point": (line(net_amount="1."), "type"),
    "padded number": (line(quantity=" 1"), "type"),
    "other digits": (line(quantity="٣"), "type"),
    "trailing line break": (VALID_LINE + "\n", "type"),
    "quantity too large": (line(quantity="2147483648"), "type"),
    "fraction too large": (line(discount_pct="1000"), "type"),
}


@pytest.fixture(scope="module")
def judged(spark):
    return dict(
        zip(STATUS_CASES, parse(spark, [text for text, _ in STATUS_CASES.values()]))
    )


@pytest.mark.parametrize("case", STATUS_CASES)
def test_assigns_first_matching_status(judged, case):
    (text, status), row = STATUS_CASES[case], judged[case]
    assert row.status == status
    assert {row[name] is not None for name in ORDER_FIELDS} == {status == "ok"}
    assert row.line_text == (None if status == "ok" else text)


def test_text_is_unquoted_and_otherwise_unchanged(spark):
    expected_names = {
        '"a,b"': "a,b",
        '"say ""hi"""': 'say "hi"',
        '""""': '"',
        '5"" nail': '5"" nail',
        ' "padded" ': ' "padded" ',
        '"back\\"': "back\\",
        '"' + '""' * 20_000 + '"': '"' * 20_000,
    }
    parsed = parse(spark, [line(product_name=raw_name) for raw_name in expected_names])
    assert [row.product_name for row in parsed] == list(expected_names.values())


def reference_split_line(text: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def reference_parse_value(text: str, data_type) -> object:
    if data_type == schemas.TEXT:
        return text
    if data_type == schemas.DATE:
        parsed_date = date.fromisoformat(text)
        return parsed_date if parsed_date.isoformat() == text else None
    integer_part, separator, fraction = text.removeprefix("-").partition(".")
    if not integer_part.isdigit() or (
        separator and not (fraction.isdigit() and len(fraction) <= 2)
    ):
        return None
    if data_type == schemas.INT:
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    return (
        Decimal(text)
        if int(integer_part) < 10 ** (data_type.precision - data_type.scale)
        else None
    )


def reference_parse_line(text: str) -> tuple[str, tuple]:
    fields = reference_split_line(text)
    nulls = (None,) * len(ORDER_FIELDS)
    if fields is None or len(fields) != len(ORDER_FIELDS):
        return "shape", nulls
    if "" in fields:
        return "missing", nulls
    try:
        values = tuple(
            reference_parse_value(v, f.dataType)
            for v, f in zip(fields, schemas.SALES_LINE)
        )
    except ValueError:
        return "type", nulls
    return ("type", nulls) if None in values else ("ok", values)


def test_matches_reference_parser_on_fuzzed_lines(spark):
    rng = Random(3)

    def fuzz_field(field: str) -> str:
        if rng.random() < 0.08:
            field = "".join(rng.choices('"",,-.0199a \\', k=rng.randrange(5)))
        return f'"{field}"' if rng.random() < 0.2 else field

    texts = [",".join(map(fuzz_field, VALID_LINE.split(","))) for _ in range(5_000)]
    parsed = [(row.status, row[-len(ORDER_FIELDS) :]) for row in parse(spark, texts)]
    assert parsed == [reference_parse_line(text) for text in texts]
    assert {status for status, _ in parsed} == {"ok", "shape", "missing", "type"}


def test_detects_files_with_unexpected_headers(spark):
    rows = [
        (2, "good.csv", VALID_LINE),
        (1, "good.csv", parsing.EXPECTED_HEADER),
        (4, "odd.csv", parsing.EXPECTED_HEADER),
        (3, "odd.csv", "id,date"),
    ]
    result_df = parsing.find_unexpected_headers(
        create_local_df(spark, rows, schemas.EXPORT_LINES)
    )
    assert sorted_tuples(result_df) == [("odd.csv", 3)]
