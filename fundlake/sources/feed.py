"""Parse stored market feed API responses into records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.days import compact_to_iso_date
from fundlake.functions.payloads import (
    HTTP_OK,
    get_body_field,
    quote_json_numbers,
    parse_body,
)
from fundlake.operators.ranking import top_k
from fundlake.runtime import collect_distinct_values
from fundlake.sources.specs import MARKET_FIELDS, MARKET_PROBLEMS, TRADES

RECORDS_FIELD = "OutBlock_1"

# A record's own date is not parsed, because the requested date overrides it.
RECORD_FIELDS = tuple(name for name in MARKET_FIELDS if name != "bas_dd")
_RECORDS_TYPE = (
    f"array<struct<{', '.join(f'{name.upper()}: string' for name in RECORD_FIELDS)}>>"
)

# More new fields than this means the feed is using values as field names; fail instead of evolving the schema.
MAX_NEW_FIELDS = 2000


def _extract_new_fields(body_col: str) -> Column:
    """Return a map per record of the fields not in the trades schema.

    Keys are lowercased, and duplicate keys keep the last value.
    """

    def extract_from_record(record: Column) -> Column:
        entries = F.map_entries(F.from_json(record, "map<string, string>"))
        new_entries = F.filter(
            entries, lambda entry: ~F.lower(entry["key"]).isin(*TRADES.columns)
        )
        return F.aggregate(
            new_entries, F.create_map().cast("map<string, string>"), upsert_entry
        )

    def upsert_entry(acc: Column, entry: Column) -> Column:
        name = F.lower(entry["key"])
        return F.map_concat(
            F.map_filter(acc, lambda key, _: key != name),
            F.create_map(name, entry["value"]),
        )

    return F.transform(
        F.from_json(body_col, f"{RECORDS_FIELD} array<string>")[RECORDS_FIELD],
        extract_from_record,
    )


def parse_responses(responses: DataFrame, keep_new_fields: bool = False) -> DataFrame:
    """Parse each response into ``bas_dd``, ``records`` and ``record_cnt``, with any failure reason in ``problem``."""
    body = parse_body(responses.sparkSession, quote_json_numbers("body"))
    parsed = responses.withColumns(
        {
            "bas_dd": compact_to_iso_date(F.col("bas_dd_api")),
            "records": get_body_field(body, RECORDS_FIELD, _RECORDS_TYPE),
            "new_fields": (
                _extract_new_fields("body")
                if keep_new_fields
                else F.lit(None).cast("array<map<string, string>>")
            ),
        }
    )
    failure_reason = (
        F.when(F.isnull("bas_dd"), "invalid day")
        .when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed call")
        .when(F.isnull("records"), "malformed body")
    )
    return parsed.withColumns(
        {"problem": failure_reason, "record_cnt": F.array_size("records")}
    ).drop("body")


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return failed or invalid responses with their failure reasons."""
    return parsed.where("problem IS NOT NULL").select(*MARKET_PROBLEMS.columns)


def get_latest_valid_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest valid response for each date and page of the fund list."""
    newest_first = [F.desc("fetched_ts"), F.desc("response_id")]
    return top_k(
        parsed.where("problem IS NULL"),
        ["bas_dd", "page_no"],
        newest_first,
        1,
        "answer_no",
    )


def summarize_requested_days(parsed: DataFrame) -> DataFrame:
    """Return one row per requested date, with ``answered`` true if any of its latest valid pages has records."""
    latest_count_sql = "max_by(record_cnt, struct(fetched_ts, response_id)) FILTER (WHERE problem IS NULL) AS record_cnt"
    pages = (
        parsed.where("bas_dd IS NOT NULL")
        .groupBy("bas_dd", "page_no")
        .agg(F.expr(latest_count_sql))
    )
    return pages.groupBy("bas_dd").agg(
        F.expr("count_if(record_cnt > 0) > 0 AS answered")
    )


def records(parsed: DataFrame) -> DataFrame:
    """Explode the latest valid pages into one row per record.

    Each row has the date, page number, ``record_no`` and the record's fields as string columns with lowercase names.
    """
    indexed_records = F.posexplode(
        F.arrays_zip("records", F.coalesce("new_fields", F.array()).alias("new_fields"))
    )
    field_exprs = (f"record.records.{name.upper()} AS {name}" for name in RECORD_FIELDS)
    exploded = get_latest_valid_pages(parsed).select(
        "bas_dd", "page_no", indexed_records.alias("record_no", "record")
    )
    return exploded.selectExpr(
        "bas_dd", "page_no", "record_no", *field_exprs, "record.new_fields"
    )


def new_columns(df: DataFrame) -> list[Column]:
    """Return one string column for each distinct key in ``new_fields``."""
    names = collect_distinct_values(
        df.select(F.explode(F.map_keys("new_fields")).alias("name")),
        "name",
        MAX_NEW_FIELDS,
    )
    if names is None:
        raise ValueError(f"The feed has more than {MAX_NEW_FIELDS} new fields")
    return [
        F.try_element_at("new_fields", F.lit(name)).alias(name)
        for name in sorted(names)
    ]
