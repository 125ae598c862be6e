"""Names, schemas and keys of the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """An input table's raw schema and keys, plus silver casts, renames and omitted columns for lakehouse tables.

    ``keys`` list the id before the day because Spark sorts fastest when the first key has the highest cardinality.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    silver_types: Mapping[str, str] = field(default_factory=dict)
    silver_names: Mapping[str, str] = field(default_factory=dict)
    silver_omits: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def through(self, last_column: str) -> "TableSpec":
        """Return a spec pruned to the columns up to and including ``last_column``, plus the keys and ``load_ts``.

        Deduplication breaks ties in column order, so pruning does not change the values of the retained columns.
        """
        names = list(self.columns)
        retained_columns = {
            *names[: names.index(last_column) + 1],
            *self.keys,
            "load_ts",
        }
        return replace(
            self,
            columns={
                name: self.columns[name] for name in names if name in retained_columns
            },
        )


LOAD_COLUMNS = {"load_ts": "timestamp", "source_sys": "string"}

# Market record fields, in feed order. The feed uses uppercase names.
MARKET_FIELDS = (
    "bas_dd",
    "isu_cd",
    "isu_nm",
    "tdd_clsprc",
    "cmpprevdd_prc",
    "fluc_rt",
    "nav",
    "tdd_opnprc",
    "tdd_hgprc",
    "tdd_lwprc",
    "acc_trdvol",
    "acc_trdval",
    "mktcap",
    "invstasst_netasst_totamt",
    "list_shrs",
    "idx_ind_nm",
    "obj_stkprc_idx",
    "cmpprevdd_idx",
    "fluc_rt_idx",
)
MARKET_LABELS = ("bas_dd", "isu_cd", "isu_nm", "idx_ind_nm")
MARKET_MEASURES = tuple(name for name in MARKET_FIELDS if name not in MARKET_LABELS)

CUSTOMERS = TableSpec(
    "customer_master",
    {
        "bas_dd": "string",
        "customer_id": "string",
        "birth_year": "int",
        "risk_profile_level": "int",
        "risk_profile_name": "string",
        "join_date": "date",
        "customer_grade": "string",
        **LOAD_COLUMNS,
    },
    keys=("customer_id", "bas_dd"),
    silver_types={"join_date": "string"},
)
CASH = TableSpec(
    "customer_cash_portfolio",
    {"customer_id": "string", "bas_dd": "string", **LOAD_COLUMNS, "cash_amt": "bigint"},
    keys=("customer_id", "bas_dd"),
    silver_types={"cash_amt": "double"},
)
HOLDINGS = TableSpec(
    "customer_etf_portfolio",
    {
        "customer_id": "string",
        "bas_dd": "string",
        **LOAD_COLUMNS,
        "etf_code": "string",
        "qty": "int",
    },
    keys=("customer_id", "bas_dd", "etf_code"),
    silver_types={"qty": "double"},
)
FUNDS = TableSpec(
    "etf_master",
    {**dict.fromkeys(MARKET_LABELS, "string"), "list_shrs": "string", **LOAD_COLUMNS},
    keys=("isu_cd", "bas_dd"),
    silver_types={"list_shrs": "double"},
)
TRADES = TableSpec(
    "etf_trades",
    {**dict.fromkeys(MARKET_FIELDS, "string"), "bas_dd_api": "string", **LOAD_COLUMNS},
    keys=("isu_cd", "bas_dd"),
    silver_types=dict.fromkeys(MARKET_MEASURES, "double"),
    silver_names={"invstasst_netasst_totamt": "invstast_netast_totamt"},
    silver_omits=tuple(LOAD_COLUMNS),
)
LAKEHOUSE_TABLES = {
    spec.name: spec for spec in (HOLDINGS, CASH, CUSTOMERS, TRADES, FUNDS)
}

MARKET_RESPONSES = TableSpec(
    "market_responses",
    {
        "response_id": "bigint",
        "bas_dd_api": "string",
        "page_no": "bigint",
        "fetched_ts": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    keys=("response_id",),
)
MARKET_PROBLEMS = replace(
    MARKET_RESPONSES,
    name="market_problems",
    columns={**MARKET_RESPONSES.through("http_status").columns, "problem": "string"},
)
FILES = TableSpec(
    "pdf_files",
    {"source_path": "string", "modified_ts": "timestamp", "content": "binary"},
    keys=("source_path",),
)
PAGES = TableSpec(
    "pdf_pages",
    {
        "source_file": "string",
        "source_path": "string",
        "page_num": "bigint",
        "text": "string",
        "parsed_at": "timestamp",
    },
    keys=("source_path", "parsed_at", "page_num"),
)
EMBEDDED_CHUNKS = TableSpec(
    "pdf_embedded",
    {
        "chunk_id": "string",
        "source_file": "string",
        "source_path": "string",
        "page_num": "bigint",
        "chunk_seq": "bigint",
        "chunk_text": "string",
        "chunk_char_len": "bigint",
        "chunked_at": "timestamp",
        "embedding": "array<float>",
    },
    keys=("chunk_id",),
)
EMBEDDING_RESPONSES = TableSpec(
    "embedding_responses",
    {
        "batch_id": "bigint",
        "requested_ts": "timestamp",
        "chunk_ids": "array<string>",
        "http_status": "int",
        "body": "string",
    },
    keys=("batch_id",),
)
QUESTIONS = TableSpec(
    "search_questions",
    {
        "question_id": "bigint",
        "asked_ts": "timestamp",
        "customer_id": "string",
        "question": "string",
        "embedding": "array<float>",
    },
    keys=("question_id",),
)
PLAIN_DOCUMENTS = TableSpec(
    "documents", {"doc_id": "bigint", "text": "string"}, keys=("doc_id",)
)
TASK_RUNS = TableSpec(
    "task_runs",
    {
        "task_run_id": "bigint",
        "run_id": "bigint",
        "usernumber": "string",
        "layer": "string",
        "table_name": "string",
        "attempt": "int",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "status": "string",
        "rows_written": "bigint",
        "failure": "struct<error_class: string, message: string>",
    },
    keys=("task_run_id",),
)


def lakehouse_table(name: str) -> TableSpec:
    """Look up a registered lakehouse table spec by name."""
    if name not in LAKEHOUSE_TABLES:
        raise ValueError(
            f"{name!r} is not a registered table; choose from {sorted(LAKEHOUSE_TABLES)}"
        )
    return LAKEHOUSE_TABLES[name]
