"""Generate a small version of every input table, sampling from small value pools so ties and edge cases are frequent.

All data is synthetic, including the deliberately corrupted files and API responses.
"""

import hashlib
import json
import math
import random
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundlake.sources import specs
from tests.support.frames import at

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
    specs.TASK_RUNS.columns["failure"]: pa.struct(
        {"error_class": pa.string(), "message": pa.string()}
    ),
}

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
CODES = [
    "069500",
    "0A1",
    "ETF0003",
    "",
    "가",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    "\N{ROCKET}",
    "a'b",
    "Z9",
]
NUMBERS = [
    "100",
    "250.5",
    " 7 ",
    "+0.35",
    "1.2340E+04",
    ".5",
    "5.",
    "0",
    "-3",
    "99000",
    "12",
]
NOT_NUMBERS = [
    None,
    "",
    "  ",
    "-",
    "N/A",
    "1,234",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "2d",
    "7\n",
    "\t7",
    "７",
]
COLUMN_VALUES = {
    "bas_dd": [
        None,
        "",
        "2026-01-01",
        "2026-01-02",
        "2026-02-01",
        "2026-02-30",
        "2026-03-01",
        "2026-03-01",
    ],
    "customer_id": [
        None,
        "",
        "c000001",
        *(f"C{number:06d}" for number in range(1, 16)),
    ],
    "etf_code": [None, "UNLISTED", *CODES],
    "isu_cd": [None, *CODES],
    "load_ts": [None, at(1, 5), at(2, 28, 23, 59), at(3, 1), at(3, 9)],
    "source_sys": ["local", "krx_api"],
    "qty": [None, 0, -4, 1, 7, 7, 60, 500, 2**31 - 1],
    "cash_amt": [None, 0, -5, 100_000, 10_000_000, 30_000_000, 75_000_001, 2**40],
    "birth_year": [None, 1900, 1955, 1976, 1990, 2031],
    "risk_profile_level": [None, 1, 3, 5, 9],
    "risk_profile_name": [None, "", "안정형", "공격투자형"],
    "join_date": [None, date(2019, 4, 1), date(2025, 12, 31)],
    "customer_grade": [None, "", "VVIP", "VIP", "vip", "GOLD", "GOLD ", "일반"],
    "isu_nm": [None, "", "Fund A", "펀드 나"],
    "idx_ind_nm": [None, "Index"],
    "bas_dd_api": ["20260101", "20260301"],
    **dict.fromkeys(specs.MARKET_MEASURES, NUMBERS * 2 + NOT_NUMBERS),
}
WORDS = [
    "ETF",
    "etf",
    "Risk",
    "레버리지",
    "위험",
    "Ä",
    "ä",
    "\N{ROCKET}",
    "fee.",
    "index",
]
WORD_SEPARATORS = [" "] * 30 + [
    "  ",
    "\t",
    NO_BREAK,
    WIDE,
    "\n",
    "\r",
    "\r\n",
    " \n",
    "\x1c",
    "\x85",
    "\N{ZERO WIDTH SPACE}",
]
PARAGRAPH_BREAKS = [
    "\n\n",
    "\r\n\r\n",
    "\n \n",
    f"\n{WIDE}\n",
    "\n\n\n\n",
    "\n\x1f\n \n",
    "\r\r",
]


def edge_case_text(rng: random.Random) -> str | None:
    """Generate paragraphs with lengths near the chunking limits and varied whitespace."""

    def make_paragraph() -> str:
        length = rng.choice(
            [3, 60, 119, 120, 398, 400, 798, 800, 801, 1000, 1001, 1100, 2600]
        )
        prose = "".join(
            rng.choice(WORDS) + rng.choice(WORD_SEPARATORS) for _ in range(length)
        )[:length]
        boundary_text = (
            "x" * rng.choice([599, 600, 601])
            + rng.choice([" ", "\n", f"{WIDE} "])
            + "y" * length
        )
        return rng.choice(
            [prose, prose, "\N{ROCKET}" * length, boundary_text, f"a{WIDE * length}b c"]
        )

    body = "".join(
        make_paragraph() + rng.choice(PARAGRAPH_BREAKS)
        for _ in range(rng.randint(1, 4))
    )
    return rng.choice(
        [
            None,
            "",
            f" {WIDE}\n",
            "Stock notice: past returns are no guide.",
            *[f" {body}"] * 6,
        ]
    )


def edge_case_vector(rng: random.Random) -> list | None:
    """Generate a valid or occasionally invalid vector. About a third of the valid ones differ only in magnitude."""
    valid = [rng.gauss(0, 1) for _ in range(64)]
    scale = rng.choice([1.0, 1.0, 4.0])
    collinear = [scale * (i % 5 - 2) for i in range(64)]
    invalid = [
        [bad_value, *valid[1:]] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return rng.choice(
        [valid] * 24
        + [collinear] * 14
        + [None, [], valid[:8], valid * 2, [0.0] * 64, *invalid]
    )


def _landing_rows(rng: random.Random, spec: specs.TableSpec, count: int) -> list[dict]:
    later_days = (
        [] if spec in (specs.CUSTOMERS, specs.FUNDS) else ["2026-03-04", "2026-03-07"]
    )
    choices = COLUMN_VALUES | {"bas_dd": COLUMN_VALUES["bas_dd"] + later_days}
    rows = [
        {name: rng.choice(choices[name]) for name in spec.columns} for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 5)


def _market_responses(rng: random.Random) -> Iterator[tuple]:
    def make_record() -> dict | None:
        fields = {
            name.upper(): rng.choice(COLUMN_VALUES[name])
            for name in specs.MARKET_FIELDS
        }
        record = {name: value for name, value in fields.items() if rng.random() < 0.9}
        return rng.choice(
            [record] * 8
            + [record | {"EXTRA": {"a": [1]}, "isu_nm": "lower case"}, {}, None]
        )

    days = [
        "20260101",
        "20260102",
        "20260121",
        "20260301",
        "20260230",
        "2026011",
        "202601011",
        "",
        "2026-1-1",
    ]
    for response_id in range(160):
        valid = json.dumps(
            {"OutBlock_1": [make_record() for _ in range(rng.choice([0, 1, 6, 9]))]},
            indent=1,
        )
        malformed = [
            None,
            "",
            "null",
            valid[:-1],
            f"{valid} x",
            f"[{valid}]",
            valid.replace('"', "'"),
            valid.lower(),
        ]
        body = rng.choice(
            [valid] * 12
            + [*malformed, '{"OutBlock_1": null}', '{"OutBlock_1": {}}', "<html>"]
        )
        request_metadata = rng.choice(days), rng.randint(1, 3), at(3, rng.randint(1, 2))
        yield response_id, *request_metadata, rng.choice([200] * 6 + [None, 503]), body
    yield 900, "20260201", 1, at(2, 1), 503, "busy"
    yield 901, "20260210", 1, at(
        2, 10
    ), 200, '{"OutBlock_1": [{"ISU_CD": "withdrawn"}]}'
    yield 902, "20260210", 1, at(2, 11), 200, '{"OutBlock_1": []}'


def _paths(rng: random.Random, count: int) -> list[tuple[str, str]]:
    names = [
        rng.choice(CODES[:3] + CODES[4:]) + rng.choice(["_a_b.pdf", "_보고 50%.pdf"])
        for _ in range(count)
    ]
    return [
        (name, f"/files/{i}/{name}") for i, name in enumerate([*names, "plain.pdf"])
    ]


def _files(rng: random.Random) -> Iterator[tuple]:
    for _, path in _paths(rng, 12):
        yield path, at(1, 1), "\f".join(
            edge_case_text(rng) or "" for _ in range(rng.randint(2, 4))
        ).encode()
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    contents = [
        None,
        b"",
        b"\xff",
        "가".encode()[:2],
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b" \n",
        b"\f",
        replacement,
    ]
    for i, content in enumerate(contents):
        yield f"/files/odd/{i}.pdf", at(1, 1), content
    for name in ("a.PDF", "a.pdf.tmp", "a.txt"):
        yield f"/files/other/{name}", at(1, 1), b"not taken"


def _pages(rng: random.Random) -> Iterator[tuple]:
    for name, path in _paths(rng, 12):
        texts = [edge_case_text(rng) for _ in range(3)]
        for parsed_at in sorted(
            rng.sample([at(1, 9), at(2, 9), at(3, 1), at(3, 5)], rng.randint(1, 3))
        ):
            for page_num, text in enumerate(texts, start=1):
                yield from [(name, path, page_num, text, parsed_at)] * rng.choice(
                    [1, 1, 2]
                )
            texts = rng.choice(
                [texts, texts[1:] or [""], [*texts[:-1], edge_case_text(rng)], [None]]
            )


def _embedded_chunks(rng: random.Random) -> Iterator[tuple]:
    paths = _paths(rng, 10)
    for i in range(320):
        chunk_id = hashlib.md5(str(i).encode()).hexdigest()
        location = (
            *rng.choice(paths + paths[:1] * 5),
            rng.randint(1, 11),
            rng.randint(1, 3),
        )
        for chunked_at in rng.sample([at(1, 1), at(2, 1)], rng.choice([1, 1, 2])):
            text = edge_case_text(rng)
            row = (
                chunk_id,
                *location,
                text,
                None if text is None else len(text),
                chunked_at,
                edge_case_vector(rng),
            )
            yield from [row] * rng.choice([1, 1, 2])


def _embedding_responses(rng: random.Random) -> Iterator[tuple]:
    for batch_id in range(120):
        ids = [
            rng.choice([None, *(f"chunk {n}" for n in range(40))])
            for _ in range(rng.randint(0, 5))
        ]
        vectors = [
            rng.choices(
                [1, -0.25, 1e-7, "2.5", " 3 ", 0.1234567891234], k=rng.randint(0, 3)
            )
            for _ in ids
        ]
        corrupted = [
            [*vectors[1:], last]
            for last in (["x"], [None], [True], [[1]], ["NaN"], ["1e999"], 3, None)
        ]
        valid = [
            {"predictions": vectors},
            {"outputs": [], "data": vectors},
            {"outputs": vectors},
        ]
        invalid = [
            {"predictions": None, "data": vectors},
            {"vectors": vectors},
            {"data": [*vectors, [1]]},
            vectors,
        ]
        body = json.dumps(
            rng.choice(
                [
                    *valid * 5,
                    *invalid,
                    {"data": str(vectors)},
                    *({"data": v} for v in corrupted),
                ]
            )
        )
        body = rng.choice([body] * 12 + [None, body[:-1], body + "}"])
        yield batch_id, at(1, rng.randint(1, 2)), ids, rng.choice(
            [200] * 9 + [None, 429]
        ), body


def _questions(rng: random.Random) -> Iterator[tuple]:
    for question_id in range(40):
        text = rng.choice(
            [None, "", " \t\n", NO_BREAK, *[" ".join(rng.sample(WORDS, 3))] * 6]
        )
        yield question_id, at(3, 8), rng.choice(
            COLUMN_VALUES["customer_id"]
        ), text, edge_case_vector(rng)


def _task_runs(rng: random.Random) -> Iterator[tuple]:
    failures = [
        None,
        (None, None),
        ("Timeout", "first\nsecond"),
        ("Empty", ""),
        (None, "\nlate"),
        ("Io", "a\r\nb"),
    ]
    for task_run_id in rng.sample(range(1000), 240):
        task = rng.choice("01"), rng.choice(["bronze", "gold"]), rng.choice(["a", "b"])
        start = at(
            rng.choice([1, 3]),
            rng.choice([1, 2]),
            rng.choice([0, 23]),
            rng.choice([0, 20, 59]),
        )
        end = rng.choice(
            [
                None,
                *(
                    start + timedelta(seconds=s)
                    for s in (-5, 0, 1.5, 90, 90, 4000, 4000)
                ),
            ]
        )
        status = rng.choice(
            ["SUCCEEDED"] * 4 + ["FAILED"] * 2 + ["failed", "RUNNING", "CANCELED"]
        )
        outcome = status, rng.choice([None, 0, 17, 2**40]), rng.choice(failures)
        row = (
            task_run_id,
            rng.randint(1, 70),
            *task,
            rng.randint(1, 2),
            start,
            end,
            *outcome,
        )
        yield from [row] * rng.choice([1, 1, 3])


def write_table(output_dir: Path, spec: specs.TableSpec, rows: list) -> None:
    """Write rows, given as tuples or dictionaries, to the table's Parquet file."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in spec.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{spec.name}.parquet"
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all edge-case tables to ``output_dir``, with rows in random order."""
    rng = random.Random(seed)
    row_counts = {
        specs.CUSTOMERS: 170,
        specs.CASH: 260,
        specs.HOLDINGS: 1100,
        specs.FUNDS: 110,
        specs.TRADES: 190,
    }
    tables = {
        **{spec: _landing_rows(rng, spec, count) for spec, count in row_counts.items()},
        specs.MARKET_RESPONSES: _market_responses(rng),
        specs.FILES: _files(rng),
        specs.PAGES: _pages(rng),
        specs.EMBEDDED_CHUNKS: _embedded_chunks(rng),
        specs.EMBEDDING_RESPONSES: _embedding_responses(rng),
        specs.QUESTIONS: _questions(rng),
        specs.PLAIN_DOCUMENTS: [(doc_id, edge_case_text(rng)) for doc_id in range(60)],
        specs.TASK_RUNS: _task_runs(rng),
    }
    for spec, rows in tables.items():
        rows = list(rows)
        write_table(output_dir, spec, rng.sample(rows, len(rows)))
