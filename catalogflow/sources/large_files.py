"""Read CSV files of any size in parallel, including files with multiline quoted fields.

A file is split into *blocks* at line boundaries, but a task cannot tell whether its first line starts a
record or continues a quoted field. Each block is therefore analyzed for both cases, and one metadata row
per block is used to resolve which applies. The remainder of a split record is then appended to the block
where it began, producing a *section* of complete records. A record with an unclosed quote is also detected
from the metadata and is not reassembled: it is truncated at the end of the block where it began.

Window functions run only on the metadata. The text is joined to small materialized tables, so it is not
shuffled as long as Spark broadcasts those tables.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    explode,
    greatest,
    lag,
    last,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from catalogflow.functions import csv_text
from catalogflow.functions.evaluation import evaluate_once
from catalogflow.session import task_count
from catalogflow.storage.scratch import pin
from catalogflow.storage.task_files import resolve_filesystem

BLOCK_BYTES = 2**22

_BLOCK_KEY = ["file_path", "start"]


def read_in_sections(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files (``file_path``, ``byte_count``) in a folder as sections of complete records."""
    sections = _assemble_sections(
        pin(_analyze_blocks(_read_blocks(files_df, folder, BLOCK_BYTES)))
    )
    with_headers = sections.join(pin(_extract_headers(sections)), "file_path")
    data_records = F.filter(
        csv_text.split_records(col("text")),
        lambda _, offset: col("before") + offset > 0,
    )
    return with_headers.join(
        pin(_compute_record_offsets(with_headers)), ["file_path", "section"]
    ).select(
        "file_path",
        "byte_count",
        "utf8",
        "header",
        "flaw",
        "row_count",
        (col("section") == 1).alias("opens_file"),
        greatest("before", lit(1)).alias("first_record"),
        data_records.alias("records"),
    )


def _read_blocks(files_df: DataFrame, folder: str, size: int) -> DataFrame:
    """Read the complete lines that start in each ``size``-byte range of a file into ``content``.

    A byte-order mark (BOM) is treated as text unless the whole file is UTF-8, which cannot be determined from
    one block. A block with a BOM is emitted both with and without it, and ``assumes_utf8`` identifies each variant.
    """
    bom = csv_text.BYTE_ORDER_MARK

    def read_byte_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        for batch, block in (
            (batch, block) for batch in batches for block in batch.to_pylist()
        ):
            start, end = block["start"], block["start"] + size
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{block['file_path']}"), 2**16
            ) as file:
                if start:
                    file.seek(start - 1)
                    file.readline(size + 1)
                content = file.read(end - file.tell())
                if content and not content.endswith(b"\n"):
                    content += file.readline()
            variants = [block | {"content": content}] if content else []
            if start == 0 and content.startswith(bom):
                without_bom = {
                    "content": content.removeprefix(bom),
                    "start": -1,
                    "assumes_utf8": True,
                }
                variants = [variants[0] | {"assumes_utf8": False}, block | without_bom]
            schema = pa.schema(
                [*batch.schema, ("assumes_utf8", pa.bool_()), ("content", pa.binary())]
            )
            yield pa.RecordBatch.from_pylist(variants, schema)

    offsets = explode(
        sequence(lit(0).cast("long"), col("byte_count") - 1, lit(size))
    ).alias("start")
    blocks = files_df.select("file_path", "byte_count", offsets).repartition(
        task_count(files_df.sparkSession), *_BLOCK_KEY
    )
    return blocks.mapInArrow(
        read_byte_ranges,
        f"{blocks.schema.toDDL()}, assumes_utf8 boolean, content binary",
    )


def _analyze_blocks(blocks: DataFrame) -> DataFrame:
    """Compute per-block encoding and quote flags, and split the content into ``head`` and ``body``.

    ``opens`` is true if the block ends inside a quote when it starts at a record boundary, and ``stays_open``
    if it does so when it starts inside a quote. In the latter case, ``head`` is the remainder of the previous record.
    """
    text = col("text")
    continuation_text = concat(lit('"'), text)
    head_length = col("head_length")
    return (
        blocks.withColumn("text", evaluate_once(decode("content", "ISO-8859-1")))
        .withColumn(
            "head_length",
            evaluate_once(length(csv_text.first_record(continuation_text)) - 1),
        )
        .select(
            *_BLOCK_KEY,
            "byte_count",
            "assumes_utf8",
            csv_text.is_utf8(col("content")).alias("utf8"),
            csv_text.has_unclosed_quote(text).alias("opens"),
            csv_text.has_unclosed_quote(continuation_text).alias("stays_open"),
            (head_length < length("content")).alias("has_body"),
            substr("content", lit(1), head_length).alias("head"),
            substr("content", head_length + 1).alias("body"),
        )
    )


def _resolve_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Flag blocks that continue a quoted field (``continues``) or start a section (``starts_section``).

    ``open_section`` is the number of sections that start before the block, and ``utf8`` applies to the whole file.
    ``is_lost`` marks blocks that only continue a record that is still unterminated at the end of the file.
    """
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("start")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A block preserves the quote state, toggles it, or sets it regardless of the initial state.
    toggle_parity = (
        count_if(col("opens") & ~col("stays_open")).over(running_window) % 2 == 1
    )
    base_state = when(col("opens") == col("stays_open"), col("opens") != col("flipped"))
    ends_in_quote = coalesce(
        last(base_state, True).over(running_window), lit(False)
    ) != col("flipped")
    starts_section = ~col("continues") | col("has_body")
    after_last_section = col("start") > F.max(when(starts_section, col("start"))).over(
        file_window
    )
    return (
        blocks.withColumn("utf8", bool_and("utf8").over(file_window))
        .filter(coalesce(col("assumes_utf8") == col("utf8"), lit(True)))
        .withColumn("flipped", toggle_parity)
        .withColumn("ends_open", ends_in_quote)
        .withColumn("continues", lag("ends_open", 1, False).over(ordered_window))
        .select(
            *_BLOCK_KEY,
            "continues",
            starts_section.alias("starts_section"),
            (
                count_if(starts_section).over(running_window)
                - starts_section.cast("long")
            ).alias("open_section"),
            (after_last_section & max_by("ends_open", "start").over(file_window)).alias(
                "is_lost"
            ),
            "utf8",
        )
    )


def _assemble_sections(blocks: DataFrame) -> DataFrame:
    """Assemble each file's blocks into record-aligned sections of decoded ``text``, numbered from 1."""
    resolved_blocks = blocks.drop("utf8").join(
        pin(_resolve_block_boundaries(blocks)), _BLOCK_KEY
    )
    empty_bytes = lit(b"")
    sorted_heads = sort_array(collect_list(struct(*_BLOCK_KEY, "head")))["head"]
    continuations = (
        resolved_blocks.filter("continues AND NOT is_lost")
        .groupBy("file_path", col("open_section").alias("section"))
        .agg(
            aggregate(
                sorted_heads, empty_bytes, lambda acc, head: concat(acc, head)
            ).alias("rest")
        )
    )
    section_head = when(col("continues"), empty_bytes).otherwise(col("head"))
    content = concat(section_head, "body", coalesce("rest", empty_bytes))
    return (
        resolved_blocks.filter("starts_section")
        .withColumn("section", col("open_section") + 1)
        .join(pin(continuations), ["file_path", "section"], "left")
        .select(
            "file_path",
            "byte_count",
            "utf8",
            "section",
            csv_text.decode(content, col("utf8")).alias("text"),
        )
    )


def _extract_headers(sections: DataFrame) -> DataFrame:
    """Parse each file's ``header`` from the first record of its first non-empty section."""
    first_record = csv_text.first_record(col("text"))
    header_record = min_by(first_record, when(first_record != "", col("section")))
    return sections.groupBy("file_path").agg(
        csv_text.parse_header(header_record).alias("header")
    )


def _compute_record_offsets(sections: DataFrame) -> DataFrame:
    """Compute each section's record offset (``before``) and its file's ``row_count`` and parse error (``flaw``)."""
    text = col("text")
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    section_stats = sections.select(
        "file_path",
        "section",
        F.size(csv_text.split_records(text)).alias("count"),
        csv_text.flaw(text, col("header")).alias("flaw"),
    )
    return section_stats.select(
        "file_path",
        "section",
        F.max("flaw").over(file_window).alias("flaw"),
        (F.sum("count").over(file_window) - 1).alias("row_count"),
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias("before"),
    )
