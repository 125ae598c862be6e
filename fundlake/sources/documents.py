"""Read document files and extract their page text."""

import importlib
import io
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import file_name
from fundlake.operators.balancing import spread
from fundlake.runtime import materialize
from fundlake.sources.folders import read_files

PDF_SUFFIX = ".pdf"
PDF_SIGNATURE = b"%PDF-"
PAGE_BREAK = "\f"

# A reader takes a file's bytes and returns the text of its pages. It is pickled and called on the executors.
PageReader = Callable[[bytes], list[str]]


def read_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the PDF files in a directory as ``source_path`` and ``content``.

    Paths are relative to the directory, so IDs derived from them stay stable if it is moved.
    """
    return read_files(spark, directory, PDF_SUFFIX)


def read_pdf(content: bytes) -> list[str]:
    """Extract page text from a PDF using the optional pypdf dependency. Implements ``PageReader``.

    Content without a PDF signature is decoded as a UTF-8 text layer.
    """
    if not content.startswith(PDF_SIGNATURE):
        return content.decode().split(PAGE_BREAK)
    try:
        pypdf = importlib.import_module("pypdf")
    except ImportError as error:
        raise ImportError(
            "Reading PDF syntax needs pypdf on the executors: install fundlake[pdf]"
        ) from error
    return [
        page.extract_text() or "" for page in pypdf.PdfReader(io.BytesIO(content)).pages
    ]


def _read_text_layers(documents: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    return documents.withColumns(
        {
            "pages": F.split(text, PAGE_BREAK),
            "reason": F.when(~F.is_valid_utf8(text), "undecodable"),
        }
    )


def _read_with(
    reader: PageReader, documents: DataFrame, content_col: Column | str = "content"
) -> DataFrame:
    def try_read_pages(content: bytes | None) -> dict:
        try:
            return (
                {"pages": pages}
                if content and (pages := reader(content))
                else {"reason": "unreadable"}
            )
        except ImportError:
            raise
        except Exception as error:
            is_text_decode_error = isinstance(
                error, UnicodeDecodeError
            ) and not content.startswith(PDF_SIGNATURE)
            return {"reason": "undecodable" if is_text_decode_error else "unreadable"}

    @F.arrow_udf("struct<pages: array<string>, reason: string>")
    def read_pages_udf(contents: pa.Array) -> pa.Array:
        result_type = pa.struct({"pages": pa.list_(pa.string()), "reason": pa.string()})
        return pa.array(
            [try_read_pages(content) for content in contents.to_pylist()], result_type
        )

    return documents.select("*", F.inline(F.array(read_pages_udf(content_col))))


def _read_by_signature(documents: DataFrame) -> DataFrame:
    """Parse files in a single pass, sending only PDF content to Python and splitting text layers natively in Spark."""
    is_pdf = F.startswith("content", F.lit(PDF_SIGNATURE))
    pdf_results = _read_with(read_pdf, documents, F.when(is_pdf, F.col("content")))
    combined_results = _read_text_layers(
        pdf_results.select(*documents.columns, F.struct("pages", "reason").alias("pdf"))
    )
    return combined_results.withColumns(
        {
            name: F.when(is_pdf, F.col("pdf")[name]).otherwise(F.col(name))
            for name in ("pages", "reason")
        }
    )


def parse_files(documents: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """Return one row per PDF file with its ``pages`` or a failure ``reason``. A bad file does not fail the job.

    Without a reader, content is treated as a UTF-8 text layer with form feeds between pages. The result is
    materialized so that each file is read once. Raises ``FileNotFoundError`` if there are no PDF files. A missing
    reader dependency also fails the job, since it is an environment error rather than a bad file.
    """
    pdf_files = documents.where(F.col("source_path").endswith(PDF_SUFFIX)).select(
        "source_path", "content"
    )
    if reader is None:
        extracted = _read_text_layers(pdf_files)
    elif reader is read_pdf:
        extracted = _read_by_signature(spread(pdf_files))
    else:
        extracted = _read_with(reader, spread(pdf_files))
    reason_sql = "CASE WHEN content IS NULL THEN 'missing' WHEN length(content) = 0 THEN 'empty' ELSE reason END"
    parsed = extracted.withColumn("reason", F.expr(reason_sql)).select(
        "source_path",
        file_name("source_path").alias("source_file"),
        "reason",
        F.expr("if(reason IS NULL, pages, NULL) AS pages"),
    )
    materialized = materialize(parsed)
    if materialized.isEmpty():
        raise FileNotFoundError(
            f"No file name ends in {PDF_SUFFIX}; check the document folder"
        )
    return materialized
