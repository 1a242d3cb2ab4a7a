"""Parse CSV files with per-file headers, arbitrary column order and types inferred from the values.

Spark's CSV reader applies one header and schema to all files. This module reads all files together while
inferring a separate schema for each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import with_columns_no_pushdown
from fleetlens.functions.text import PLAIN_DECIMAL, split_lines, is_full_match
from fleetlens.functions.times import parse_time
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.pieces import explode_lines

NULL_VALUES = ("", "NA")
# Maps each inferred type to the output column that holds its values.
VALUE_COLUMNS = {"number": "number_value", "time": "time_value", "text": "text_value"}


def split_csv_fields(line: Column | str) -> Column:
    """Split a line on commas outside double quotes, then trim spaces from each field and unquote it."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:[^,"]++|"[^"]*+"?)*+)'), 1
    )
    return F.transform(F.transform(fields, lambda field: F.trim(field)), unquote)


def header_line() -> Column:
    """Return an aggregate expression for the first non-empty line across a file's chunks."""
    first_line = F.get(F.array_remove(split_lines("file_text"), ""), 0)
    return F.min_by(first_line, F.when(first_line.isNotNull(), F.col("lines_before")))


def parse_csv_records(chunks: DataFrame) -> DataFrame:
    """Split each line into ``fields``, skipping empty lines and lines equal to the chunk's ``header``.

    Each record also includes the header's field count as ``header_fields``.
    """
    chunks_with_field_count = chunks.withColumn(
        "header_fields", F.size(split_csv_fields("header"))
    )
    lines = explode_lines(
        chunks_with_field_count,
        "file_path",
        "header",
        "header_fields",
        number_type="bigint",
    )
    records = lines.where("line NOT IN ('', header)").drop("header")
    return with_columns_no_pushdown(records, {"fields": split_csv_fields("line")})


def ragged_records(records: DataFrame) -> DataFrame:
    """Return the records whose field count differs from their header's."""
    field_counts = records.selectExpr(
        "file_path", "line_no", "size(fields) AS field_count", "header_fields", "line"
    )
    return field_counts.where("field_count != header_fields")


def infer_column_schemas(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Infer each file's schema and add it as ``columns``, an array of ``place`` (index), ``name`` and ``type``.

    For duplicate column names, only the first is kept. The type is ``number`` if all values are plain decimals,
    ``time`` if all are valid timestamps, ``text`` otherwise, and null if the column has no values.
    """
    field = F.col("field")
    is_timestamp = (
        is_full_match(field, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        & parse_time(field).isNotNull()
    )
    type_mask = (
        F.when(is_full_match(field, PLAIN_DECIMAL), 1)
        .when(is_timestamp, 2)
        .otherwise(3)
    )
    column_types = (
        records.select(
            "file_path",
            F.posexplode(F.slice("fields", 1, F.col("header_fields"))).alias(
                "place", "field"
            ),
        )
        .where(~field.isin(*NULL_VALUES))
        .groupBy("file_path", "place")
        .agg(
            F.element_at(F.lit(list(VALUE_COLUMNS)), F.bit_or(type_mask)).alias("type")
        )
        .groupBy("file_path")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "type"))).alias("types")
        )
    )
    columns_expr = """filter(
        transform(names, (name, place) -> struct(place, name, types[place] AS type)),
        column -> array_position(names, column.name) = column.place + 1)"""
    parsed_headers = with_columns_no_pushdown(
        headers, {"names": split_csv_fields("header")}
    )
    return parsed_headers.join(column_types, "file_path", "left").selectExpr(
        *headers.columns, f"{columns_expr} AS columns"
    )


def to_typed_values(records: DataFrame, schemas: DataFrame) -> DataFrame:
    """Unpivot to one row per record and column, storing each value in the ``VALUE_COLUMNS`` column for its type."""
    cells = lookup_join(
        records, schemas.select("file_path", "columns"), ["file_path"]
    ).selectExpr("*", "inline(columns)")
    raw_value = F.get("fields", F.col("place"))
    column_type = F.coalesce("type", F.lit("text"))
    field = F.when(~raw_value.isin(*NULL_VALUES), raw_value)
    values_by_type = {
        "number": field.cast("double"),
        "time": parse_time(field),
        "text": field,
    }
    return cells.select(
        "file_path",
        "line_no",
        F.col("name").alias("column_name"),
        column_type.alias("column_type"),
        *[
            F.when(column_type == type_name, value).alias(VALUE_COLUMNS[type_name])
            for type_name, value in values_by_type.items()
        ],
    )
