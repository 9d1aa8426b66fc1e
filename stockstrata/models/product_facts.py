"""Feature and train/test split expressions for the models that impute missing product attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEST_SPLIT_MODULUS = 5


def data_split(label_col: str) -> Column:
    """Assign ``unlabeled`` if the label is null, otherwise ``test`` to every fifth id and ``train`` to the rest."""
    return F.expr(f"""CASE WHEN {label_col} IS NULL THEN 'unlabeled'
                 WHEN product_id % {_TEST_SPLIT_MODULUS} = 0 THEN 'test'
                 ELSE 'train' END AS data_split""")


def terms(**attributes: str) -> Column:
    """Return the distinct title tokens plus a ``name=value`` token for each of ``attributes``, all lowercased."""
    title_tokens = (
        r"regexp_extract_all(lower(coalesce(title, '')), r'[\p{L}\p{N}]+', 0)"
    )
    attr_tokens = ", ".join(
        f"'{name}=' || coalesce(lower(trim(string({expr}))), '')"
        for name, expr in attributes.items()
    )
    return F.expr(f"array_union({title_tokens}, array({attr_tokens})) AS terms")
