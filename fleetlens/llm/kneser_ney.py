"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted arrays of hashes.

A character's surprisal is decomposed into a sum: the surprisal under a uniform distribution, plus one term for each
context suffix seen in training, plus one for each n-gram suffix seen in training. The terms are independent, so a
model of any size can be partitioned arbitrarily and the partial sums added up.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import RaggedArray, mix64
from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize, release

NUM_CODE_POINTS = 0x110000
UNIFORM_BITS_PER_CHAR = math.log2(NUM_CODE_POINTS)

# N-grams are encoded with four bytes per code point.
_ENDING = "substring(gram, 5)"
_CONTEXT = "substring(gram, 1, length(gram) - 4)"


class KneserNeyModel(NamedTuple):
    """Some or all terms of one model: values in ``bits``, looked up by binary search on sorted 64-bit ``keys``."""

    keys: np.ndarray
    bits: np.ndarray

    def sums(self, keys: np.ndarray) -> np.ndarray:
        """Sum the matching terms for each row of :func:`lookup_keys`. Missing keys contribute zero."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.bits[indices], 0).sum(axis=1)


def lookup_keys(ngrams: np.ndarray) -> np.ndarray:
    """For each row of code points, return the keys of all terms that can apply to its last character."""
    widths = range(1, ngrams.shape[1] + 1)
    return np.column_stack(
        [
            key
            for width in widths
            for key in (
                _hash_ngrams(ngrams[:, -width:]),
                ~_hash_ngrams(ngrams[:, -width:-1]),
            )
        ]
    )


def estimate_terms(
    counts_df: DataFrame, model_cols: Sequence[str], order: int
) -> DataFrame:
    """Fit one model per ``model_cols`` group from all its n-gram counts (``gram``, ``n``) of the given ``order``.

    Returns a scratch table of each model's terms: ``key``, ``bits``, and ``uses``, the frequency in the training texts.
    """
    ngrams_df = materialize(_count_all_orders(counts_df, model_cols, order))
    level_cols = [*model_cols, "width"]
    discount_expr = "least(greatest(count_if(n = 1) / greatest(count_if(n = 1) + 2 * count_if(n = 2), 1), 0.1), 0.9)"
    discounts_df = ngrams_df.groupBy(level_cols).agg(
        F.expr(discount_expr).alias("discount")
    )
    with_context_df = ngrams_df.withColumn("context", F.expr(_CONTEXT))
    totals_df = with_context_df.groupBy(*level_cols, "context").agg(
        F.sum("n").alias("total"), F.count("*").alias("followers")
    )
    smoothing_cols = {
        "share": F.expr("(n - discount) / total"),
        "left_over": F.expr("discount * followers / total"),
    }
    fitted_df = materialize(
        lookup_join(
            lookup_join(with_context_df, totals_df, ["context", *level_cols]),
            discounts_df,
            level_cols,
        ).withColumns(smoothing_cols)
    )

    order_dfs = [
        fitted_df.where("width = 1").withColumn("lower", F.lit(1 / NUM_CODE_POINTS))
    ]
    for width in range(2, order + 1):
        lower_order_df = order_dfs[-1].selectExpr(
            *model_cols, "gram AS ending", "share + left_over * lower AS lower"
        )
        current_order_df = fitted_df.where(F.col("width") == width).withColumn(
            "ending", F.expr(_ENDING)
        )
        order_dfs.append(
            lookup_join(current_order_df, lower_order_df, ["ending", *model_cols]).drop(
                "ending"
            )
        )
    ngram_terms_df = reduce(DataFrame.union, order_dfs).selectExpr(
        *model_cols, "gram", "-log2(1 + share / left_over / lower)", "uses"
    )
    backoff_terms_df = fitted_df.groupBy(*model_cols, "context").agg(
        -F.log2(F.max("left_over")), F.sum("uses")
    )
    unhashed_df = ngram_terms_df.withColumn("is_context", F.lit(False)).union(
        backoff_terms_df.withColumn("is_context", F.lit(True))
    )
    terms_df = materialize(
        _with_hash_key(
            unhashed_df.toDF(*model_cols, "points", "bits", "uses", "is_context")
        )
    )
    release(ngrams_df, fitted_df)
    return terms_df


def _count_all_orders(
    counts_df: DataFrame, model_cols: Sequence[str], order: int
) -> DataFrame:
    """Count n-grams of every ``width``. Lower orders use continuation counts (distinct preceding characters)."""
    order_dfs = [
        counts_df.selectExpr(*model_cols, "gram", "n", "n AS uses", f"{order} AS width")
    ]
    for width in range(order - 1, 0, -1):
        by_suffix = order_dfs[-1].groupBy(*model_cols, F.expr(_ENDING).alias("gram"))
        order_dfs.append(
            by_suffix.agg(
                F.count("*").alias("n"),
                F.sum("uses").alias("uses"),
                F.lit(width).alias("width"),
            )
        )
    return reduce(DataFrame.union, order_dfs)


def _with_hash_key(terms_df: DataFrame) -> DataFrame:
    passthrough_df = terms_df.drop("points", "is_context")

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        code_points = RaggedArray.of_binary(batch["points"], "<u4")
        keys = np.empty(len(batch), np.int64)
        for width in np.unique(code_points.lengths):
            rows = np.flatnonzero(code_points.lengths == width)
            keys[rows] = _hash_ngrams(
                code_points.take(rows).values.reshape(len(rows), width)
            )
        is_context = batch["is_context"].to_numpy(zero_copy_only=False)
        return [
            *batch.drop_columns(["points", "is_context"]).columns,
            np.where(is_context, ~keys, keys),
        ]

    return map_chunks(
        terms_df, hash_batch, f"{passthrough_df.schema.toNullable().toDDL()}, key long"
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        keys = mix64(keys + column)
    return keys.view(np.int64)
