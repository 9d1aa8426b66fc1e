"""Parse raw landing files into typed product rows.

A store's export is one JSON object with a ``products`` array. Each element is parsed as a variant, so an invalid
value can't affect other values and undeclared fields stay available.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, try_variant_get

from stockstrata.functions.numbers import to_bigint, to_double
from stockstrata.operators.projections import with_columns_evaluated_once

# The declared product fields: name in the feed, Bronze column, type.
FIELDS = (
    ("id", "product_id", "bigint"),
    ("title", "title", "string"),
    ("category", "category", "string"),
    ("brand", "brand", "string"),
    ("price", "price", "double"),
    ("stock", "stock", "bigint"),
    ("discountPercentage", "discount_percentage", "double"),
    ("rating", "rating", "double"),
    ("weight", "weight", "bigint"),
    ("minimumOrderQuantity", "minimum_order_quantity", "bigint"),
)
NUMERIC_FIELDS = tuple(field for field in FIELDS if field[2] != "string")
LABEL_FIELDS = tuple(field for field, _, dtype in FIELDS if dtype == "string")
PRODUCT_COLUMNS = tuple(column for _, column, _ in FIELDS)

# Read every field as a string first, because the feed contains both quoted and unquoted numbers.
PRODUCT_SCHEMA = f"struct<{', '.join(f'{field}: string' for field, _, _ in FIELDS)}>"

# Identifies one write of a file. Rows with the same key are duplicates.
WRITE_KEY = ("source_file", "modified_time")

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# A lookahead on the first letter before trying the three names halves the matching time.
_NUMERIC_LABEL_PATTERN = rf'("(?=[tcb])(?:title|category|brand)"\s*+:\s*+)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])'


def deduplicate_writes(files: DataFrame) -> DataFrame:
    return files.dropDuplicates(list(WRITE_KEY))


def parse_documents(files: DataFrame, json_column: Column | str = "body") -> DataFrame:
    """Add ``verdict`` and ``entries``, which holds the ``products`` array or null if there is none.

    The verdict is ``malformed`` unless the text is exactly one JSON value, ``no_products`` unless that value is an
    object with a ``products`` array, ``empty`` if the array is empty, and ``ok`` otherwise.
    """
    # Duplicate keys are valid JSON and the last value wins; the parser supports this only through a session config.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after a complete value. To detect it, wrap the text in an object with its
    # hash as a trailing sentinel, which parses only if everything before it is valid. Wrapped in an array, the text
    # must also yield exactly one element.
    wrapped_json = """'{"text":' || _text || ',"seal":' || xxhash64(_text) || '}'"""
    is_json = f"""from_json({wrapped_json}, 'seal bigint', {_STRICT_JSON_OPTIONS}).seal = xxhash64(_text)
                  AND json_array_length('[' || _text || ']') = 1"""
    validated = with_columns_evaluated_once(
        files.withColumn(
            "_text", col(json_column) if isinstance(json_column, str) else json_column
        ),
        _is_json=is_json,
    )
    return with_columns_evaluated_once(
        validated, entries=f"IF(_is_json, {_parse_products_sql('_text')}, NULL)"
    ).selectExpr(
        *files.columns,
        """CASE WHEN _is_json IS NOT TRUE THEN 'malformed'
                WHEN entries IS NULL THEN 'no_products'
                WHEN size(entries) = 0 THEN 'empty'
                ELSE 'ok' END AS verdict""",
        "entries",
    )


def _parse_products_sql(json_column: str) -> str:
    """Build SQL to parse each product as a variant. One variant for the whole document could exceed the size limit."""
    return f"from_json({json_column}, 'products array<variant>', {_STRICT_JSON_OPTIONS}).products"


def explode_entries(documents: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per element, including nulls, with a zero-based ``entry_no`` and ``entry``."""
    return documents.selectExpr(
        "* EXCEPT (entries)", "posexplode(entries) AS (entry_no, entry)"
    )


def parse_product_rows(files: DataFrame) -> DataFrame:
    """Parse ``files`` into conformed entries. A file with none yields one row with ``body`` and a null ``entry_no``.

    An unquoted numeric label, such as the brand ``7.50``, keeps its original formatting, which a variant would lose.
    Files containing one are parsed a second time with those numbers quoted, only to extract the labels.
    """
    documents = parse_documents(files).withColumn(
        "_quoted", regexp_replace("body", _NUMERIC_LABEL_PATTERN, '$1"$2"')
    )
    quoted_entries = f"IF(_quoted = body, array(), {_parse_products_sql('_quoted')})"
    entry_pairs = documents.selectExpr(
        "* EXCEPT (body, entries, _quoted)",
        "IF(verdict = 'ok', NULL, body) AS body",
        f"posexplode_outer(arrays_zip(entries, coalesce({quoted_entries}, array()))) AS (entry_no, _pair)",
    )
    conformed = conform(
        entry_pairs.selectExpr(
            "* EXCEPT (_pair)", "_pair.entries AS entry", "_pair.`1` AS _quoted"
        )
    )
    label_columns = {
        name: coalesce(try_variant_get("_quoted", f"$.{name}", "string"), name)
        for name in LABEL_FIELDS
    }
    return conformed.withColumns(label_columns).drop("_quoted")


def conform(entries: DataFrame) -> DataFrame:
    """Add the typed product columns and ``sent``, a struct of the declared fields as strings.

    Fields that are missing or fail conversion are null.
    """
    converters = {"string": col, "double": to_double, "bigint": to_bigint}
    return entries.selectExpr(
        "*", f"try_cast(entry AS {PRODUCT_SCHEMA}) AS sent"
    ).select(
        "*",
        *[
            converters[dtype](f"sent.{field}").alias(column)
            for field, column, dtype in FIELDS
        ],
    )


def rejected_fields() -> Column:
    """Return an array of ``(field_name, value)`` for a conformed row's non-null values that failed conversion."""
    rejection_exprs = ", ".join(
        f"""IF(sent.{field} IS NOT NULL AND {column} IS NULL,
               named_struct('field_name', '{field}', 'value', sent.{field}), NULL)"""
        for field, column, _ in NUMERIC_FIELDS
    )
    return expr(f"array_except(array({rejection_exprs}), array(NULL))")


def extra_fields() -> Column:
    """Return a map of an exploded row's undeclared field names to their variant values."""
    declared_names = ", ".join(f"'{field}'" for field, _, _ in FIELDS)
    return expr(
        f"map_filter(try_cast(entry AS map<string, variant>), (name, _) -> name NOT IN ({declared_names}))"
    )
