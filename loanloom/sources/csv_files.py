"""Read records from CSV files of any size in parallel blocks.

Spark's CSV source reads each file in a single task if fields may contain line breaks. This module
reads files as splittable text and reassembles multiline records afterwards: a line with an odd
number of quotes opens or closes a span of lines that belong to one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import csv_text
from loanloom.functions.sql_text import literal, named_columns
from loanloom.operators.ordered import running_totals
from loanloom.operators.skew import HotKeys, join_summary
from loanloom.sources.storage import escape_glob, materialize

_MALFORMED_RECORD = literal('"')
_LINE_PATTERN = r"(?!\z)([^\n]*+)\n?"


def read_records(spark: SparkSession, paths: Sequence[str], file_id: str) -> DataFrame:
    """Return ``file_id, is_header, record``. The ``file_id`` expression may use ``_metadata``.

    Only files with multiline records and lines that match their file's first line need sorting.
    All other lines are already complete records and need no shuffle.
    """
    lines_df = _read_lines(spark, paths, file_id)
    summary_df = materialize(_summarize_files(lines_df))
    lines_df = join_summary(lines_df, summary_df, ["file_id"])
    needs_sort = "has_spans OR xxhash64(text) = first_hash"
    single_line_df = lines_df.filter(f"NOT ({needs_sort})").selectExpr(
        "file_id", "false", "text"
    )
    truncated_df = summary_df.filter("ends_in_half_a_break").selectExpr(
        "file_id", "false", _MALFORMED_RECORD
    )
    assembled_df = _assemble_records(lines_df.filter(needs_sort))
    return assembled_df.union(single_line_df).union(truncated_df).filter("record != ''")


def content_digests(
    spark: SparkSession, paths: Sequence[str], file_id: str
) -> DataFrame:
    """Return ``file_id, of_lines``: a hash of lines and line numbers, independent of input splits."""
    lines_df = _read_lines(spark, paths, file_id)
    lines_df = materialize(
        lines_df.selectExpr(
            "file_id", "block", "line_no", "xxhash64(text, n_bytes) AS hash"
        )
    )
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        *named_columns(n="count(*)", first="min(line_no)")
    )
    offset_expr = "sum(n) OVER (PARTITION BY file_id ORDER BY block) - n - first"
    offsets_df = materialize(
        blocks_df.select("file_id", "block", *named_columns(shift=offset_expr))
    )
    return (
        join_summary(lines_df, offsets_df, ["file_id", "block"], spread_by=["line_no"])
        .groupBy("file_id")
        .agg(*named_columns(of_lines="bit_xor(xxhash64(line_no + shift, hash))"))
    )


def records_of_whole_files(files_df: DataFrame) -> DataFrame:
    """Like ``read_records``, for small files given as rows of ``file_id`` and ``content``."""
    explode_expr = (
        f"posexplode({csv_text.records('string(content)')}) AS (position, record)"
    )
    records_df = files_df.selectExpr("file_id", explode_expr)
    return records_df.selectExpr("file_id", "position = 0 AS is_header", "record")


def digests_of_whole_files(files_df: DataFrame) -> DataFrame:
    """Compute the same hashes as ``content_digests`` from rows of ``file_id`` and ``content``."""
    # Latin-1 maps every byte to a character, so even invalid UTF-8 bytes are included in the hash.
    strip_bom_expr = (
        "if(substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content)"
    )
    explode_expr = rf"posexplode(regexp_extract_all(decode({strip_bom_expr}, 'ISO-8859-1'), r'{_LINE_PATTERN}', 1))"
    strip_cr_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    line_hash_expr = (
        f"xxhash64(encode({strip_cr_expr}, 'ISO-8859-1'), length(line) + 1)"
    )
    return (
        files_df.selectExpr("file_id", f"{explode_expr} AS (line_no, line)")
        .groupBy("file_id")
        .agg(
            *named_columns(
                of_lines=f"bit_xor(xxhash64(bigint(line_no), {line_hash_expr}))"
            )
        )
    )


def _read_lines(spark: SparkSession, paths: Sequence[str], file_id: str) -> DataFrame:
    """Read files as lines, with ``block`` and ``line_no`` as the sort key within each file.

    Both depend on the input splits, which vary with the number of executors, so they must never
    be compared across scans.
    """
    return spark.read.text(list(map(escape_glob, paths)), lineSep="\n").select(
        *named_columns(
            file_id=file_id,
            file_size="_metadata.file_size",
            block="_metadata.file_block_start",
            line_no="monotonically_increasing_id()",
            n_bytes="octet_length(value) + 1",
            ends_in_cr=r"endswith(value, '\r')",
            text="if(ends_in_cr, left(value, length(value) - 1), value)",
            toggle="""(octet_length(value) - octet_length(replace(value, '"'))) % 2""",
        )
    )


def _summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's first-line hash and flags for multiline records and a trailing bare CR."""
    # The reader strips line feeds and a three-byte BOM; the byte counts reveal a missing final LF.
    missing_final_lf = "pmod(file_size - sum(n_bytes), 3) != 0"
    blocks_df = lines_df.groupBy("file_id", "file_size", "block").agg(
        *named_columns(
            n_bytes="sum(n_bytes)",
            first_hash="min_by(xxhash64(text), line_no) FILTER (WHERE text != '')",
            ends_in_cr="max_by(ends_in_cr, line_no)",
            has_spans="any(toggle = 1)",
        )
    )
    return (
        blocks_df.groupBy("file_id", "file_size")
        .agg(
            *named_columns(
                first_hash="min_by(first_hash, block) FILTER (WHERE first_hash IS NOT NULL)",
                ends_in_half_a_break=f"max_by(ends_in_cr, block) AND {missing_final_lf}",
                has_spans="any(has_spans)",
            )
        )
        .drop("file_size")
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Flag each file's header and merge the lines between opening and closing quotes."""
    lines_df = materialize(
        lines_df.select("file_id", "block", "line_no", "text", "ends_in_cr", "toggle")
    )
    count_exprs = {"toggles": "toggle", "filled": "int(text != '')", "place": "1"}
    annotated_df = running_totals(
        lines_df, ["block", "line_no"], count_exprs, ["file_id"]
    ).select(
        "file_id",
        "text",
        "ends_in_cr",
        *named_columns(
            place="place_running",
            is_header="filled_running = 1",
            span="(toggles_running - 1) div 2",
            open_before="(toggles_running - toggle) % 2 = 1",
            open_after="toggles_running % 2 = 1",
            never_closed="open_after AND toggles_running = toggles_total",
        ),
    )
    in_span = "(open_before OR open_after)"
    single_line_df = annotated_df.filter(f"NOT {in_span}").selectExpr(
        "file_id", "is_header", "text AS record"
    )
    return single_line_df.unionByName(
        _merge_multiline_records(materialize(annotated_df.filter(in_span)))
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each span into one record.

    Unbalanced quotes can enclose most of a file, so each line is validated individually first.
    A span with an invalid line is emitted as a malformed record without collecting its lines.
    """
    span_keys = ["file_id", "span"]
    balanced_line_expr = (
        """concat(if(open_before, '"', ''), text, if(open_after, '"', ''))"""
    )
    spans_df = lines_df.groupBy(*span_keys).agg(
        *named_columns(
            start="min(place)",
            broken=f"any(never_closed OR NOT {csv_text.is_well_formed(balanced_line_expr)})",
        )
    )
    line_expr = r"text || CASE WHEN NOT open_after THEN '' WHEN ends_in_cr THEN '\r\n' ELSE '\n' END"
    sorted_lines_expr = (
        f"sort_array(collect_list(struct(place, {line_expr} AS piece))).piece"
    )
    return (
        HotKeys.find(lines_df, *span_keys)
        .join(lines_df, spans_df)
        .filter("NOT broken OR place = start")
        .groupBy(*span_keys)
        .agg(
            *named_columns(
                is_header="any(is_header)",
                record=f"if(any(broken), {_MALFORMED_RECORD}, array_join({sorted_lines_expr}, ''))",
            )
        )
        .drop("span")
    )
