"""Fuzz tests that compare the landed file parser with Python's JSON parser on randomly mutated exports."""

import json
import math
import random
import re
from decimal import Decimal

from stockstrata.plans import feed
from tests.comparison import assert_same_rows
from tests.rows import make_landed_files

EXPORT = r"""{"total": 2, "products": [{"id": 12, "title": "a\u00e9 \"b\"", "brand": 7.50, "price": "1.5",
    "stock": -20.5e1, "tags": [true, {"id": 1}]}, null, {"id": " 3", "stock": 9223372036854775807, "price": 0.001}]}"""
MUTATION_TOKENS = [
    *'{}[],:" \n\t\\/019.eE+-x',
    "",
    "NaN",
    "null",
    "\ufeff",
    '"brand":1,',
]


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def as_decimal(value) -> Decimal | None:
    is_decimal = isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    )
    return Decimal(value) if is_decimal else None


def as_bigint(value) -> int | None:
    number = as_decimal(value)
    return int(number) if number is not None and -(2**63) - 1 < number < 2**63 else None


def as_double(value) -> float | None:
    number = as_decimal(value)
    return (
        float(number) if number is not None and math.isfinite(float(number)) else None
    )


def parse_reference_rows(body: str) -> list[tuple]:
    """Return ``(verdict, entry_no, product_id, title, brand, stock, price)`` per entry, or one row if there are none."""
    try:
        document = json.loads(
            body,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        return [("malformed", *[None] * 6)]
    products = document.get("products") if isinstance(document, dict) else None
    if not isinstance(products, list) or not products:
        return [("empty" if products == [] else "no_products", *[None] * 6)]
    field_getters = [
        product.get if isinstance(product, dict) else {}.get for product in products
    ]
    return [
        (
            "ok",
            entry_no,
            as_bigint(get("id")),
            get("title"),
            get("brand"),
            as_bigint(get("stock")),
            as_double(get("price")),
        )
        for entry_no, get in enumerate(field_getters)
    ]


def mutate_export(rng: random.Random) -> str:
    offset = rng.randrange(len(EXPORT) + 1)
    return (
        EXPORT[:offset]
        + rng.choice(MUTATION_TOKENS)
        + EXPORT[offset + rng.choice([0, 0, 1, 1, 2, 5]) :]
    )


def test_verdicts_and_values_match_strict_reference_parser(spark):
    rng = random.Random(7)
    nonstandard_json = [
        '{"products": [1,]}',
        '{"products": [NaN]}',
        '{"products": [1]} // note',
        '{"products": ["a\nb"]}',
    ]
    bodies = [EXPORT, *nonstandard_json, *{mutate_export(rng) for _ in range(6000)}]
    files_df = make_landed_files(spark, *[(body, 0, body) for body in bodies])
    columns = (
        "source_file",
        "verdict",
        "entry_no",
        "product_id",
        "title",
        "brand",
        "stock",
        "price",
    )
    expected = [(body, *row) for body in bodies for row in parse_reference_rows(body)]
    assert_same_rows(
        feed.parse_product_rows(files_df).select(*columns).collect(), expected
    )


def test_parses_valid_export_exceeding_variant_size_limit(spark):
    entry_sql = """'{"id": 1, "description": "' || repeat('x', 1000000) || '"},'"""
    files_df = spark.range(140, 141).selectExpr(
        f"""'{{"products": [' || repeat({entry_sql}, id) || '7]}}' AS body"""
    )
    assert tuple(
        feed.parse_documents(files_df).selectExpr("verdict", "size(entries)").first()
    ) == ("ok", 141)
