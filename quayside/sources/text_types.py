"""Type inference and casting for sources whose columns are all read as strings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from quayside.frames import as_schema
from quayside.functions.names import spelling
from quayside.functions.parsing import (
    DATE,
    DATETIME_PATTERN,
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    try_parse,
)

_LARGE_INTEGER_TYPE = DecimalType(38, 0)
# Candidate types for inference, in order of preference, with the regex their values must match.
_TYPE_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    DoubleType(): FLOAT_PATTERN,
    DateType(): DATE,
    TimestampNTZType(): DATETIME_PATTERN,
}
_WIDE_TYPE_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    _LARGE_INTEGER_TYPE: r"[+-]?\d{1,38}",
    DoubleType(): FLOAT_PATTERN,
    DateType(): DATE,
    TimestampNTZType(): rf"{DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?",
    BooleanType(): "(?i:true|false)",
}
_TYPES = [*_WIDE_TYPE_PATTERNS, StringType()]
# In widening order: each type covers the range of those before it.
_NUMERIC_TYPES = _TYPES[:4]

_SAMPLE_ROWS = 20

TypePatterns = Mapping[DataType, str]


def make_column_aliases(names: Sequence[str]) -> list[str]:
    """Return positional column aliases, since Spark resolves names case-insensitively."""
    return [f"__{index}" for index in range(len(names))]


@dataclass(frozen=True)
class ColumnTypes:
    """Schema and type inference settings for a text source. Schemas may be given as DDL.

    `declared` fixes both the columns and their types. Otherwise column names come from the source:
    those in `hints` use the hinted type, and the rest are inferred, or remain strings if `infer`
    is False. Inference prefers a column's `stored` type whenever the values fit it, so a batch
    with only nulls, or only digits in a string code column, does not change the column's type.
    `wide` also enables inference of booleans, ISO timestamps and integers of up to 38 digits.
    """

    declared: StructType | str | None = None
    hints: StructType | str | None = None
    infer: bool = True
    stored: StructType | None = None
    wide: bool = False

    @property
    def declared_names(self) -> list[str]:
        return list(_index_types_by_name(self.declared))

    def values(
        self, raw_df: DataFrame, names: Sequence[str], plain_numbers: bool = False
    ) -> list[Column]:
        """Return expressions that cast each aliased column of `raw_df` to its resolved type."""
        explicit_types = _index_types_by_name(self.declared or self.hints)
        stored_types = _index_types_by_name(self.stored)
        names_by_alias = dict(zip(make_column_aliases(names), names))
        to_infer = {
            alias: stored_types.get(name)
            for alias, name in names_by_alias.items()
            if name not in explicit_types
        }
        patterns = _WIDE_TYPE_PATTERNS if self.wide else _TYPE_PATTERNS
        inferred_types = (
            _infer_column_types(raw_df, to_infer, patterns)
            if self.infer and to_infer
            else {}
        )

        def cast_column(alias: str) -> Column:
            if alias in to_infer:
                # Inference has already validated the format of every value.
                return col(alias).try_cast(inferred_types.get(alias, StringType()))
            return try_parse(
                col(alias),
                explicit_types[names_by_alias[alias]],
                plain_numbers=plain_numbers,
            )

        return [cast_column(alias) for alias in names_by_alias]


def _infer_column_types(
    raw_df: DataFrame,
    preferred_types: Mapping[str, DataType | None],
    patterns: TypePatterns,
) -> dict[str, DataType]:
    """Infer a type for each column that fits all of its values.

    A single non-matching value rules out a type, so sampling the first rows leaves few candidates,
    and none for free text. One aggregation then checks the remaining candidates against all rows.
    """
    sample_rows = raw_df.select(*preferred_types).take(_SAMPLE_ROWS)
    candidates = {
        alias: _filter_candidate_types([r[alias] for r in sample_rows], patterns)
        for alias in preferred_types
    }
    to_check = {
        alias: remaining for alias, remaining in candidates.items() if remaining
    }
    types = dict.fromkeys(preferred_types, StringType())
    if not to_check:
        return types

    def build_digit_count_sql(alias: str) -> str:
        needs_precision = _LARGE_INTEGER_TYPE in to_check[alias]
        return (
            f"octet_length(trim(LEADING '+-0' FROM {alias}))"
            if needs_precision
            else "0"
        )

    index_exprs = (
        f"{_build_type_index_sql(alias, remaining)} AS {alias}_place"
        for alias, remaining in to_check.items()
    )
    agg_exprs = (
        f"array(min({alias}_place), max({alias}_place), max({build_digit_count_sql(alias)}))"
        for alias in to_check
    )
    stats = raw_df.selectExpr("*", *index_exprs).selectExpr(*agg_exprs).first()
    for alias, (min_index, max_index, max_digits) in zip(to_check, stats):
        common_type = _resolve_common_type(min_index, max_index, preferred_types[alias])
        types[alias] = (
            DecimalType(max_digits or 38, 0)
            if common_type == _LARGE_INTEGER_TYPE
            else common_type
        )
    return types


def _filter_candidate_types(
    values: Sequence[str | None], patterns: TypePatterns
) -> TypePatterns:
    def is_candidate(data_type: DataType, value: str) -> bool:
        matches_pattern = re.fullmatch(patterns[data_type], value, re.ASCII) is not None
        return matches_pattern and (
            data_type != IntegerType() or abs(float(value)) <= 2**31
        )

    non_null = [value for value in values if value is not None]
    return {
        dtype: pattern
        for dtype, pattern in patterns.items()
        if all(is_candidate(dtype, v) for v in non_null)
    }


def _build_type_index_sql(alias: str, candidates: TypePatterns) -> str:
    """Build SQL for the _TYPES index of the first candidate that fits a value; nulls stay null."""
    # Skip the cast when the length guarantees the value is in range; failed casts are slow.
    range_checks = {
        IntegerType(): f"""octet_length({alias}) < 10
            OR try_cast({alias} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1}""",
        LongType(): f"octet_length({alias}) < 19 OR try_cast({alias} AS BIGINT) IS NOT NULL",
        DoubleType(): "true",
    }

    def build_type_check_sql(data_type: DataType) -> str:
        is_castable = f"try_cast({alias} AS {data_type.simpleString()}) IS NOT NULL"
        matches_pattern = rf"{alias} RLIKE r'^(?:{candidates[data_type]})\z'"
        return f"{matches_pattern} AND ({range_checks.get(data_type, is_castable)})"

    cases = " ".join(
        f"WHEN {build_type_check_sql(dtype)} THEN {_TYPES.index(dtype)}"
        for dtype in candidates
    )
    return (
        f"CASE {cases} WHEN {alias} IS NOT NULL THEN {_TYPES.index(StringType())} END"
    )


def _resolve_common_type(
    min_index: int | None, max_index: int | None, preferred_type: DataType | None
) -> DataType:
    """Return the common type for a range of _TYPES indexes, using `preferred_type` if it fits.

    A column with no non-null values defaults to string.
    """
    if max_index is None:
        compatible_types = _TYPES[::-1]
    elif max_index < len(_NUMERIC_TYPES):
        compatible_types = [*_NUMERIC_TYPES[max_index:], StringType()]
    else:
        compatible_types = (
            [_TYPES[max_index], StringType()]
            if min_index == max_index
            else [StringType()]
        )
    return preferred_type if preferred_type in compatible_types else compatible_types[0]


def _index_types_by_name(schema: StructType | str | None) -> dict[str, DataType]:
    return {
        spelling(field.name): field.dataType
        for field in as_schema(schema or StructType())
    }
