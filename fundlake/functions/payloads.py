"""Strict parsing of stored JSON response bodies."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HTTP_OK = 200

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_END_SENTINEL = "end of body"

# From the end of the previous match, capture any complete strings and other text before the next number,
# then the number itself unless it is used as a key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*:)"
)


def quote_json_numbers(body: Column | str) -> Column:
    """Quote the numeric literals in a JSON string so that parsing preserves their formatting, such as ``1.50``."""
    return F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')


def parse_body(spark: SparkSession, body: Column | str) -> Column:
    """Parse a response body for ``get_body_field``, returning null unless it is a single well-formed JSON value.

    Spark's parsers ignore anything after the first value, so the body is wrapped in an array with a sentinel to
    make trailing text a parse error. For duplicate keys, the last value wins. Spark only supports this through
    a session config, which this function enables as a side effect.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, True)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda value: F.try_variant_get(value, "$[1]", "string") == _END_SENTINEL,
    )
    return F.get(validated, 0)


def get_body_field(
    parsed_body: Column | str, field_name: str, data_type: str = "variant"
) -> Column:
    """Extract a top-level field from a parsed body, or null if it is missing or cannot be cast to ``data_type``.

    When extracted as a variant, an explicit JSON null is distinct from SQL NULL.
    """
    return F.try_variant_get(parsed_body, f"$[0].{field_name}", data_type)
