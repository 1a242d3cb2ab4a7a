"""Parse typed records from noisy delimited text.

Collectors emit unquoted records mixed with prompts, warnings and repeated headers.
Spark's CSV reader would parse such lines permissively. This parser rejects lines that do not match
the declared format and accepts numbers only in plain notation.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetlens.functions.columns import with_columns_no_pushdown
from fleetlens.functions.text import plain_decimal, parse_unsigned_int
from fleetlens.functions.times import parse_time

_COMMA_DECIMAL = " *-?[0-9]*,[0-9]+ *"


@dataclass(frozen=True)
class RecordFormat:
    """Schema and parsing options for one type of delimited record.

    ``schema`` is a DDL string of string, integer, double and timestamp_ntz fields, which may be ``NOT NULL``.
    Empty or unparseable fields, such as ``NA`` for a number, are read as null.
    """

    schema: str
    separator: str = ","
    time_layout: str = "yyyy-MM-dd HH:mm:ss"
    trim: bool = False

    @cached_property
    def _fields(self) -> list[StructField]:
        return StructType.fromDDL(self.schema).fields

    def split(self, line: Column | str) -> Column:
        """Split a line on the separator into an array of tokens."""
        return F.split(
            line, "".join(c if c.isalnum() else f"\\{c}" for c in self.separator)
        )

    def has_all_fields(self, tokens: Column | str) -> Column:
        """Check whether the token count equals the schema's field count."""
        return F.size(tokens) == len(self._fields)

    def values(self, tokens: Column | str) -> dict[str, Column]:
        """Return a typed column for each field, keyed by field name."""
        return {
            field.name: self._read(self._text(tokens, i), field)
            for i, field in enumerate(self._fields)
        }

    def read(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``line`` and add its fields as columns. All are null if the field count does not match the schema."""
        tokenized_df = lines_df.withColumn("_pieces", self.split("line"))
        valid_tokens = F.when(self.has_all_fields("_pieces"), F.col("_pieces"))
        return with_columns_no_pushdown(tokenized_df, self.values(valid_tokens)).drop(
            "_pieces"
        )

    def read_strictly(
        self, lines_df: DataFrame, text: Column | str = "line"
    ) -> DataFrame:
        """Parse ``text`` and add its fields and a ``reject_reason`` column, which is null for valid records.

        A record is invalid if it has the wrong field count, an unparseable field, or an empty ``NOT NULL`` field.
        """
        parsed_df = with_columns_no_pushdown(
            lines_df.withColumn("_pieces", self.split(text)), self.values("_pieces")
        )
        reason = F.when(
            ~self.has_all_fields("_pieces"), f"expected {len(self._fields)} fields"
        )
        for i, field in enumerate(self._fields):
            is_missing = F.isnull(field.name)
            reason = reason.when(
                is_missing & (self._text("_pieces", i) != ""),
                f"{field.name} is unreadable",
            )
            if not field.nullable:
                reason = reason.when(is_missing, f"{field.name} is missing")
        return parsed_df.withColumn("reject_reason", reason).drop("_pieces")

    def is_faultless(self, tokens: Column) -> Column:
        """Check whether :meth:`read_strictly` would accept a line with these tokens."""
        is_valid = self.has_all_fields(tokens)
        values = self.values(tokens)
        for i, field in enumerate(self._fields):
            is_valid &= values[field.name].isNotNull() | (
                F.lit(field.nullable) & (self._text(tokens, i) == "")
            )
        return is_valid

    def with_decimal_points(self, line: Column) -> Column:
        """A line with a point for each decimal comma, or null unless exactly one reading gives it the right width.

        Where commas also separate the fields, the line is read once with its decimal commas as early as possible and
        once with them as late as possible. If these readings agree, there is no other.
        """
        separator = rf"\Q{self.separator}\E"
        token_regex = f"(?:(?!{separator}).)*+"
        is_double = [isinstance(f.dataType, DoubleType) for f in self._fields]

        def normalize(number_regex: str) -> Column:
            pattern = rf"(?s)\A{separator.join(f'({number_regex if double else token_regex})' for double in is_double)}\z"
            tokens = [
                F.regexp_extract(line, pattern, i + 1) for i in range(len(is_double))
            ]
            normalized = [
                F.translate(token, ",", ".") if double else token
                for token, double in zip(tokens, is_double)
            ]
            return F.when(line.rlike(pattern), F.concat_ws(self.separator, *normalized))

        leftmost = normalize(f"{_COMMA_DECIMAL}|{token_regex}")
        rightmost = normalize(f"{token_regex}|{_COMMA_DECIMAL}")
        return F.when(leftmost == rightmost, leftmost)

    @property
    def names(self) -> list[str]:
        """The field names, in schema order."""
        return [field.name for field in self._fields]

    def _text(self, tokens: Column | str, index: int) -> Column:
        return F.trim(F.get(tokens, index)) if self.trim else F.get(tokens, index)

    def _read(self, text: Column, field: StructField) -> Column:
        match field.dataType:
            case StringType():
                return F.when(text != "", text)
            case IntegralType():
                return parse_unsigned_int(text, field.dataType.simpleString())
            case DoubleType():
                return plain_decimal(text)
            case TimestampNTZType():
                return parse_time(text, self.time_layout)
        raise ValueError(
            f"field {field.name} has the unsupported type {field.dataType.simpleString()}"
        )
