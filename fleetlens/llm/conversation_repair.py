"""Minimum-cost repair of conversation structure, using dynamic programming over a compressed grammar.

A valid conversation is an optional system turn followed by user/assistant turn pairs. Spark SQL sorts the rows and
encodes each as a role and a fault. Re-Pair compression finds the substrings these sequences share, so each one is
solved once for all conversations in a batch; see ``transfer_matrices``.

The unit of work is a segment of bounded length. Most conversations fit in one segment; longer ones are split using a
range sort. Their segment matrices are multiplied in a tree reduction and the boundary states are propagated back down.
Each segment is then repaired independently, giving the same result as a single pass.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.chunks import Columns, map_chunks, map_partitions
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.transfer_matrices import (
    AFTER_USER,
    END_SYMBOL,
    FAULTS,
    MATRIX_DTYPE,
    ROLES,
    START,
    Alphabet,
    EditCosts,
    MatrixProducts,
)
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import with_group_row_number
from fleetlens.storage import materialize, release

_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEYS = ["conv_id", "segment"]
_TURNS_SCHEMA = "array<struct<turn: long, role: string, text: string, edit: string>>"


@dataclass(frozen=True)
class RepairResult:
    """The materialized repaired ``segments`` and the views derived from them."""

    segments: DataFrame

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count rows with that fault,
        and ``illegal`` counts invalid role transitions between adjacent rows. The audit has one letter per edit: Keep,
        Rerole, Delete or Insert.
        """
        ordered_segments = _collect_in_segment_order(
            "first_turn", "last_turn", "roles", "faults", "audit"
        ).alias("pieces")
        turn_span = "CAST(max(last_turn) AS DECIMAL(20)) - min(first_turn) + 1"
        conversations = self.segments.groupBy("conv_id").agg(
            ordered_segments,
            F.expr(f"coalesce({turn_span} - sum(n_turns), 0) AS unused"),
            F.sum("cost").alias("cost"),
        )
        # A turn number that spans a segment boundary was counted twice.
        double_counted = "size(filter(pieces, (piece, at) -> piece.last_turn = get(pieces, at + 1).first_turn))"
        concatenated = {
            name: F.array_join(f"pieces.{name}", "")
            for name in ("roles", "faults", "audit")
        }
        return conversations.withColumns(concatenated).selectExpr(
            "conv_id",
            f"try_cast(unused + {double_counted} AS BIGINT) AS gaps",
            *[
                f"bigint(regexp_count(faults, '{name[0]}')) AS {name}"
                for name in ("blank", "duplicate", "truncated")
            ],
            "bigint(regexp_count(roles, '(?!su|ua|au).(?=.)')) AS illegal",
            "cost",
            "audit",
        )

    def turns(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, 0-based ``position``, original ``turn``, ``role``, ``text``, ``edit``."""
        size = F.col("n_repaired")
        offset = (
            F.sum(size).over(Window.partitionBy("conv_id").orderBy("segment")) - size
        )
        offsets = self.segments.where("n_segments > 1").select(
            *_SEGMENT_KEYS, offset.alias("before")
        )
        later_segments = lookup_join(
            self.segments.where("segment > 0"), offsets, _SEGMENT_KEYS, nulls_match=True
        )
        with_offsets = (
            self.segments.where("segment = 0")
            .withColumn("before", F.lit(0))
            .unionByName(later_segments)
        )
        return with_offsets.select(
            "conv_id", "before", F.posexplode("turns")
        ).selectExpr("conv_id", "before + pos AS position", "col.*")

    def digests(self) -> DataFrame:
        """Return ``repaired_sha256``, the hash of the newline-joined ``role:text`` lines of each non-empty conversation.

        SHA-256 is sequential, so a long conversation is streamed through a single task, one segment at a time.
        """
        lines = F.transform(
            "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        texts = self.segments.where("n_repaired > 0").withColumn(
            "text", F.array_join(lines, "\n").cast("binary")
        )
        short_digests = texts.where("n_segments = 1").select(
            "conv_id", F.sha2("text", 256).alias("repaired_sha256")
        )

        def hash_segments(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            for conv_id, segments in groupby(rows, itemgetter("conv_id")):
                hasher = hashlib.sha256(next(segments)["text"])
                for segment in segments:
                    hasher.update(b"\n" + segment["text"])
                yield [[conv_id], [hasher.hexdigest()]]

        long_texts = (
            texts.where("n_segments > 1")
            .select(*_SEGMENT_KEYS, "text")
            .repartition("conv_id")
        )
        return short_digests.union(
            map_partitions(
                long_texts.sortWithinPartitions(_SEGMENT_KEYS),
                hash_segments,
                short_digests.schema,
            )
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, segment_rows: int = 256
) -> RepairResult:
    """Find and apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are sorted by turn
    (nulls first), then by role and text. Each row gets the first fault that applies: *blank* if its text is only
    whitespace, *duplicate* if an earlier row has the same role and full text, and *truncated* if its last
    non-whitespace character is not one of ``.!?``. Blank and duplicate rows must be deleted. Any other row may be kept,
    deleted or reassigned to ``user`` or ``assistant``, and empty turns may be inserted. Ties on cost go to the repair
    whose audit sorts first.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input gives
    empty output. ``segment_rows`` limits how much of one conversation a task holds and does not affect the result.
    """
    if segment_rows < 2:
        raise ValueError(f"segment_rows must be at least 2, got {segment_rows}")
    alphabet = Alphabet.of(costs)
    df = turns.select(
        "conv_id", F.col("turn").cast("long"), text_or_empty("role"), text_or_empty()
    )
    long_conversations = materialize(
        df.groupBy("conv_id").count().where(F.col("count") > segment_rows)
    )
    segments = _with_default_boundary_states(
        _whole(
            lookup_join(
                df, long_conversations, ["conv_id"], "left_anti", nulls_match=True
            )
        )
    )
    intermediates = [long_conversations]
    if max_rows := long_conversations.select(F.max("count")).first()[0]:
        long_segments = materialize(
            _split_into_segments(df, long_conversations, segment_rows)
        )
        matrices = materialize(_compute_segment_matrices(long_segments, alphabet))
        states = _compute_boundary_states(
            matrices, (max_rows - 1) // segment_rows + 1, segment_rows
        )
        segments = segments.unionByName(
            lookup_join(long_segments, states, _SEGMENT_KEYS, nulls_match=True)
        )
        intermediates += [long_segments, matrices]
    repaired = materialize(_repair_segments(segments, alphabet))
    release(*intermediates)
    return RepairResult(repaired)


def _whole(df: DataFrame) -> DataFrame:
    """Build a single segment for each short conversation. The windows and the aggregation share one shuffle."""
    numbered = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("conv_id").orderBy(_TURN_SORT_COLUMNS)),
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    return _aggregate_segments(
        numbered.withColumns(
            {
                "first_position": first_position,
                "segment": F.lit(0),
                "n_segments": F.lit(1),
            }
        )
    )


def _split_into_segments(
    df: DataFrame, long_conversations: DataFrame, segment_rows: int
) -> DataFrame:
    """Split the long conversations into segments of at most ``segment_rows`` rows."""
    # Identical rows can sort in any order, so break ties by source partition to avoid skew in the range sort.
    with_origin = df.withColumn("origin", F.spark_partition_id())
    hashed = lookup_join(
        with_origin, long_conversations, ["conv_id"], "left_semi", nulls_match=True
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    numbered = with_group_row_number(
        hashed, ["conv_id"], [*_TURN_SORT_COLUMNS, "origin"], "position"
    )
    dedup_keys = ["digest", "role", "conv_id"]
    occurrences = numbered.groupBy(dedup_keys).agg(
        F.min("position").alias("first_position"), F.count("*").alias("copies")
    )
    segment_exprs = {
        "segment": f"(position - 1) div {segment_rows}",
        "n_segments": f"(group_size - 1) div {segment_rows} + 1",
    }
    flagged = lookup_join(
        numbered, occurrences.where("copies > 1"), dedup_keys, "left", nulls_match=True
    )
    return _aggregate_segments(
        flagged.withColumns(
            {name: F.expr(expr) for name, expr in segment_exprs.items()}
        )
    )


def _aggregate_segments(df: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with its ``turns`` and one letter per turn in ``roles`` and ``faults``."""
    role_initial = F.substring("role", 1, 1)
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last_char == "", "b")
        .when(F.col("position") > F.col("first_position"), "d")
        .when(last_char.isin(".", "!", "?"), "-")
        .otherwise("t")
    )
    role = F.when(role_initial.isin(*ROLES), role_initial).otherwise("?")
    entry = F.struct(
        "position",
        role.alias("role"),
        fault.alias("fault"),
        F.struct(*_TURN_SORT_COLUMNS).alias("row"),
    )
    return (
        df.groupBy(*_SEGMENT_KEYS, "n_segments")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            "conv_id",
            "bigint(segment) AS segment",
            "bigint(n_segments) AS n_segments",
            "array_min(entries.row.turn) AS first_turn",
            "array_max(entries.row.turn) AS last_turn",
            "size(array_compact(array_distinct(entries.row.turn))) AS n_turns",
            "array_join(entries.role, '') AS roles",
            "array_join(entries.fault, '') AS faults",
            "entries.row AS turns",
        )
    )


def _with_default_boundary_states(conversations: DataFrame) -> DataFrame:
    """Set ``entry`` and ``exit`` to ``START``: a complete conversation begins there and its end symbol returns there."""
    return conversations.withColumns({"entry": F.lit(START), "exit": F.lit(START)})


def _encode_symbols(chunk: pa.RecordBatch) -> RaggedArray:
    def encode_column(name: str, letters: str) -> RaggedArray:
        text = RaggedArray.of_binary(chunk[name], "u1")
        return text.holding(
            (text.values[:, None] == np.frombuffer(letters.encode(), np.uint8)).argmax(
                axis=1
            )
        )

    roles = encode_column("roles", ROLES)
    faults = encode_column("faults", FAULTS)
    is_last = chunk["segment"].to_numpy() == chunk["n_segments"].to_numpy() - 1
    symbols = np.insert(
        roles.values * len(FAULTS) + faults.values,
        roles.offsets[1:][is_last],
        END_SYMBOL,
    )
    return RaggedArray.of_lengths(symbols, roles.lengths + is_last)


def _compute_segment_matrices(segments: DataFrame, alphabet: Alphabet) -> DataFrame:
    def multiply(chunk: pa.RecordBatch) -> Columns:
        return [
            *chunk.columns[:2],
            _serialize_matrices(
                MatrixProducts(_encode_symbols(chunk), alphabet.matrices).matrices
            ),
        ]

    sequences = segments.select(*_SEGMENT_KEYS, "n_segments", "roles", "faults")
    return map_chunks(
        sequences, multiply, f"{_fields(segments, _SEGMENT_KEYS)}, matrix binary"
    )


def _compute_boundary_states(
    matrices: DataFrame, max_segments: int, fan_in: int
) -> DataFrame:
    """Compute each segment's ``entry`` and ``exit`` state on the optimal path through its conversation.

    Each group of ``fan_in`` segments forms one parent segment, whose states are computed recursively.
    """
    groups = matrices.groupBy("conv_id", F.expr(f"segment div {fan_in} AS above")).agg(
        _collect_in_segment_order("matrix")["matrix"].alias("members")
    )
    groups = groups.withColumnRenamed("above", "segment")
    key_schema = _fields(matrices, _SEGMENT_KEYS)

    def build_chains(chunk: pa.RecordBatch) -> tuple[RaggedArray, MatrixProducts]:
        members = RaggedArray.of_binary(chunk["members"].flatten(), MATRIX_DTYPE).values
        chains = RaggedArray.of_lengths(
            np.arange(len(members)), chunk["members"].value_lengths().to_numpy()
        )
        return chains, MatrixProducts(chains, members)

    def multiply(chunk: pa.RecordBatch) -> Columns:
        return [
            *chunk.columns[:2],
            _serialize_matrices(build_chains(chunk)[1].matrices),
        ]

    def propagate_states(chunk: pa.RecordBatch) -> Columns:
        chains, products = build_chains(chunk)
        _, entry_states, exit_states = products.paths(
            chunk["entry"].to_numpy(), chunk["exit"].to_numpy()
        ).T
        segment_ids = (
            chunk["segment"].to_numpy()[chains.owners] * fan_in + chains.places
        )
        return [
            chunk["conv_id"].take(chains.owners),
            segment_ids,
            entry_states,
            exit_states,
        ]

    if max_segments <= fan_in:
        groups_with_states = _with_default_boundary_states(groups)
    else:
        products = map_chunks(groups, multiply, f"{key_schema}, matrix binary")
        states = _compute_boundary_states(
            products, (max_segments - 1) // fan_in + 1, fan_in
        )
        groups_with_states = lookup_join(
            groups, states, _SEGMENT_KEYS, nulls_match=True
        )
    return map_chunks(
        groups_with_states, propagate_states, f"{key_schema}, entry int, exit int"
    )


def _repair_segments(segments: DataFrame, alphabet: Alphabet) -> DataFrame:
    passthrough_columns = [
        name for name in segments.columns if name not in ("turns", "entry", "exit")
    ]

    def repair_chunk(chunk: pa.RecordBatch) -> Columns:
        symbols = _encode_symbols(chunk)
        entry_states = chunk["entry"].to_numpy()
        exit_states = chunk["exit"].to_numpy()
        products = MatrixProducts(symbols, alphabet.matrices)
        costs = products.matrices["cost"][
            np.arange(len(symbols)), entry_states, exit_states
        ].astype(np.int64)
        steps = products.paths(entry_states, exit_states)
        edits = alphabet.audits.take(
            np.ravel_multi_index(steps.T, alphabet.matrices["cost"].shape)
        )
        audits = RaggedArray(edits.values, edits.offsets[symbols.offsets])
        retained = audits.where(audits.values != ord("D"))
        turns = pa.ListArray.from_arrays(
            pa.array(retained.offsets, pa.int32()),
            _apply_edits(chunk["turns"], steps, edits),
        )
        return [
            *chunk.select(passthrough_columns).columns,
            costs,
            audits.to_binary(),
            retained.lengths,
            turns,
        ]

    schema = f"{_fields(segments, passthrough_columns)}, cost long, audit string, n_repaired long, turns {_TURNS_SCHEMA}"
    return map_chunks(segments, repair_chunk, schema)


def _apply_edits(
    turns: pa.ListArray, steps: np.ndarray, edits: RaggedArray
) -> pa.StructArray:
    """Apply each step's ``edits`` and return the resulting rows. Every step except an end symbol consumes one turn."""
    symbols, entry_states, _ = steps.T
    is_retained = edits.values != ord("D")
    edit_codes = edits.values[is_retained]
    step_indices = edits.owners[is_retained]
    rows = turns.flatten().take(
        pa.array(
            (np.cumsum(symbols != END_SYMBOL) - 1)[step_indices],
            mask=edit_codes == ord("I"),
        )
    )
    turn, role, text = rows.flatten()
    # Roles alternate within a step, starting with the role its entry state expects.
    expected_role = pa.array(["user", "assistant"]).take(
        ((entry_states[step_indices] == AFTER_USER) + edits.places[is_retained]) % 2
    )
    columns = [
        turn,
        pc.if_else(edit_codes == ord("K"), role, expected_role),
        text.fill_null(""),
        pa.array(edit_codes.view("S1")),
    ]
    return pa.StructArray.from_arrays(columns, [*_TURN_SORT_COLUMNS, "edit"])


def _collect_in_segment_order(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("segment", *columns)))


def _serialize_matrices(matrices: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrices.view(np.uint8), np.arange(len(matrices) + 1) * MATRIX_DTYPE.itemsize
    ).to_binary()


def _fields(df: DataFrame, columns: list[str]) -> str:
    return df.select(columns).schema.toNullable().toDDL()
