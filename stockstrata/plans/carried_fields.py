"""Schema evolution for product fields outside the standard schema.

Every Bronze row stores the raw values of its extra fields in the ``other_fields`` map. Each field also gets a column
whose comment records the source field name. Unless a type is declared, the column is a variant, so the field's type
can change between files without data loss.
"""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from stockstrata.functions.numbers import bigint_sql, double_sql, to_double

_COMMENT_PREFIX = "feed field "


def build_extra_columns(
    source_fields: Iterable[str],
    declared_types: Mapping[str, str],
    existing_schema: StructType,
    reserved_names: Iterable[str],
) -> list[Column]:
    """Build a column from ``other_fields`` for each field in ``source_fields`` or ``declared_types`` (SQL types).

    A field keeps its column and type from ``existing_schema``. Declaring a different type creates a new column.
    New columns use the field name in snake case, with a suffix from 2 if it is taken or in ``reserved_names``.
    """
    columns_by_field = {
        unquote(column.metadata["comment"].removeprefix(_COMMENT_PREFIX)): column
        for column in existing_schema
        if column.metadata.get("comment", "").startswith(_COMMENT_PREFIX)
    }
    field_types = {
        field: (
            columns_by_field[field].dataType
            if field in columns_by_field
            else VariantType()
        )
        for field in source_fields
    }
    field_types |= {
        field: DataType.fromDDL(ddl) for field, ddl in declared_types.items()
    }
    new_fields = [
        field
        for field, dtype in field_types.items()
        if field not in columns_by_field or columns_by_field[field].dataType != dtype
    ]
    for field, name in _assign_column_names(
        new_fields, [*existing_schema.names, *reserved_names]
    ).items():
        columns_by_field[field] = StructField(
            name,
            field_types[field],
            metadata={"comment": _COMMENT_PREFIX + quote(field)},
        )
    return [
        expr(_cast_variant_sql(f"other_fields[{_sql_string_literal(field)}]", dtype))
        .cast(dtype)
        .alias(columns_by_field[field].name, metadata=columns_by_field[field].metadata)
        for field, dtype in field_types.items()
    ]


def product_detail_columns() -> list[Column]:
    """Extract ``sku``, ``description``, ``tag_count`` and ``width`` from a Bronze row; null where missing."""
    return [
        expr("try_cast(other_fields.sku AS string) AS sku"),
        expr("try_cast(other_fields.description AS string) AS description"),
        expr("array_size(try_cast(other_fields.tags AS array<variant>)) AS tag_count"),
        to_double("to_json(try_variant_get(other_fields.dimensions, '$.width'))").alias(
            "width"
        ),
    ]


def _cast_variant_sql(variant_sql: str, dtype: DataType) -> str:
    """Build SQL to cast a variant to ``dtype``. Incompatible parts become null; numbers cast as in standard fields."""
    scalar_sql = f"try_cast({variant_sql} AS string)"
    map_sql = f"try_cast({variant_sql} AS map<string, variant>)"
    match dtype:
        case VariantType():
            return f"IF(is_variant_null({variant_sql}), NULL, {variant_sql})"
        case ArrayType():
            return f"transform(try_cast({variant_sql} AS array<variant>), item -> {_cast_variant_sql('item', dtype.elementType)})"
        case MapType(keyType=StringType()):
            return f"transform_values({map_sql}, (_, item) -> {_cast_variant_sql('item', dtype.valueType)})"
        case StructType():
            field_exprs = [
                _cast_variant_sql(
                    f"{map_sql}[{_sql_string_literal(field.name)}]", field.dataType
                )
                for field in dtype
            ]
            return f"IF({map_sql} IS NULL, NULL, struct({', '.join(field_exprs)}))"
        case IntegralType():
            scalar_sql = bigint_sql(scalar_sql)
        case DoubleType() | FloatType():
            scalar_sql = double_sql(scalar_sql)
    return f"try_cast({scalar_sql} AS {dtype.simpleString()})"


def _assign_column_names(
    fields: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    used_names = {name.lower() for name in reserved_names}
    names_by_field = {}
    for field in sorted(fields, key=lambda field: (_snake_case(field) != field, field)):
        name, suffix = _snake_case(field), 1
        while name in used_names:
            suffix += 1
            name = f"{_snake_case(field)}_{suffix}"
        used_names.add(name)
        names_by_field[field] = name
    return names_by_field


def _snake_case(field: str) -> str:
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", field)
    return re.sub(r"\W+", "_", underscored).strip("_").lower() or "field"


def _sql_string_literal(value: str) -> str:
    """Return a hex-encoded string literal to prevent SQL injection through feed field names."""
    return f"string(X'{value.encode().hex()}')"
