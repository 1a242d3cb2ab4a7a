"""Repair tagged records corrupted by terminal line wrapping or a client's locale.

A narrow terminal wraps a record over several lines, and some locales print a decimal comma, which is parsed as an
extra delimiter. Both can be reversed deterministically. Ambiguous records remain rejected.

Continuation lines are looked up within the record's own file chunk. For multi-chunk files, only the malformed
records and the first few lines of each chunk are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import with_columns_no_pushdown
from fleetlens.functions.text import split_lines
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.pieces import as_file_chunks
from fleetlens.sources.records import RecordFormat


def repair_records(
    captures: DataFrame, marker: str, record_format: RecordFormat, max_lines: int
) -> DataFrame:
    """Return one row per malformed record after ``marker``, with its ``line``, ``reject_reason`` and repair result.

    A record may span up to ``max_lines`` lines in total. Continuation lines must be non-empty and must not contain
    the marker, and all but the last must be the same length as the first line. The longest candidate that parses
    as a valid record is used, so a wrapped number is never truncated when its remaining digits are available.
    ``repair`` and ``line_count`` describe the fix; they and the parsed fields are null if the repair failed.
    """
    if max_lines < 1:
        raise ValueError(f"a record has at least one line, got max_lines={max_lines}")
    record_text = F.substr("line", F.instr("line", marker) + len(marker))
    chunks = as_file_chunks(captures).withColumn("lines", split_lines("file_text"))
    marked_lines = _find_marked_lines(chunks, marker, max_lines - 1)
    malformed_records = (
        record_format.read_strictly(marked_lines, record_text)
        .where("reject_reason IS NOT NULL")
        .drop(*record_format.names)
    )
    records_with_lookahead = _fill_following_across_pieces(
        malformed_records, chunks, max_lines - 1
    )

    def build_candidate(continuation_count: Column) -> Column:
        unwrapped_text = F.concat(
            record_text, F.array_join(F.slice("following", 1, continuation_count), "")
        )
        repaired_text = record_format.with_decimal_points(unwrapped_text)
        repair_steps = F.when(continuation_count > 0, "unwrapped"), F.when(
            repaired_text != unwrapped_text, "decimal comma"
        )
        repair = F.concat_ws(" and ", *repair_steps).alias("repair")
        line_count = (continuation_count + 1).alias("line_count")
        return F.struct(
            repair, line_count, record_format.split(repaired_text).alias("pieces")
        )

    continuation_counts = F.filter(
        F.sequence(F.size("following"), F.lit(0)),
        lambda count: _is_valid_continuation(count, marker),
    )
    valid_candidates = F.filter(
        F.transform(continuation_counts, build_candidate),
        lambda candidate: record_format.is_faultless(candidate["pieces"]),
    )
    fields = [
        value.alias(name)
        for name, value in record_format.values(F.col("_best.pieces")).items()
    ]
    return with_columns_no_pushdown(
        records_with_lookahead, {"_best": F.get(valid_candidates, 0)}
    ).select(
        "file_path",
        "line_no",
        "line",
        "reject_reason",
        "_best.repair",
        "_best.line_count",
        *fields,
    )


def _find_marked_lines(chunks: DataFrame, marker: str, lookahead: int) -> DataFrame:
    """Return the lines containing ``marker``, each with up to ``lookahead`` subsequent lines in ``following``.

    ``piece_end`` is the line number of the last line in the chunk.
    """

    def to_struct_if_marked(line: Column, index: Column) -> Column:
        line_no = (F.col("lines_before") + index + 1).cast("int")
        following = F.slice("lines", index + 2, lookahead)
        line_struct = F.struct(
            line_no.alias("line_no"), line.alias("line"), following.alias("following")
        )
        return F.when(line.contains(marker), line_struct)

    marked_lines = F.inline(F.array_compact(F.transform("lines", to_struct_if_marked)))
    return chunks.selectExpr("*", "lines_before + size(lines) AS piece_end").select(
        "file_path", "piece_end", marked_lines
    )


def _fill_following_across_pieces(
    records: DataFrame, chunks: DataFrame, lookahead: int
) -> DataFrame:
    """Extend ``following`` to at most ``lookahead`` lines using later chunks, which may each be shorter than that."""
    leading_lines_expr = f"transform(slice(lines, 1, {lookahead}), (line, i) -> struct(lines_before + i + 1 AS line_no, line AS line))"
    candidate_chunk_ends_expr = f"sequence(head.line_no - {lookahead}, lines_before)"
    lookahead_lines = (
        chunks.where("NOT is_whole")
        .selectExpr(
            "file_path", "lines_before", f"explode({leading_lines_expr}) AS head"
        )
        .selectExpr(
            "file_path", "head", f"explode({candidate_chunk_ends_expr}) AS piece_end"
        )
        .groupBy("file_path", "piece_end")
        .agg(F.expr("sort_array(collect_list(head)).line AS ahead"))
    )
    following = F.expr(
        f"slice(concat(following, coalesce(ahead, array())), 1, {lookahead})"
    )
    return (
        lookup_join(records, lookahead_lines, ["file_path", "piece_end"], "left")
        .withColumn("following", following)
        .drop("ahead")
    )


def _is_valid_continuation(continuation_count: Column, marker: str) -> Column:
    """Check whether the first ``continuation_count`` lines of ``following`` can be a continuation of ``line``."""
    continuation_lines = F.slice("following", 1, continuation_count)
    middle_lines = F.slice("following", 1, F.greatest(continuation_count - 1, F.lit(0)))
    all_nonempty_and_unmarked = F.forall(
        continuation_lines, lambda line: (line != "") & ~line.contains(marker)
    )
    return all_nonempty_and_unmarked & F.forall(
        middle_lines, lambda line: F.length(line) == F.length("line")
    )
