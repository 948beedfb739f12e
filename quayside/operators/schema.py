"""Schema drift detection and target schema evolution."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.errors import ConfigError, SchemaConflict
from quayside.functions.columns import get_data_schema, named, quoted
from quayside.functions.names import disambiguate_column_names, spelling

# Each type can be read as any later one in its chain, so widening never rewrites stored files.
_TYPE_PROMOTIONS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)


@dataclass(frozen=True)
class SchemaDrift:
    """Sorted names of the columns that differ between a source and its target."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()


def find_drift(source: StructType, target: StructType | None) -> SchemaDrift:
    """Compare schemas by exact column name, ignoring column order and nullability.

    No drift is reported if `target` is None.
    """
    if target is None:
        return SchemaDrift()
    new_types, old_types = (
        {spelling(f.name): f.dataType.simpleString() for f in schema}
        for schema in (source, target)
    )
    return SchemaDrift(
        added=tuple(sorted(new_types.keys() - old_types.keys())),
        removed=tuple(sorted(old_types.keys() - new_types.keys())),
        retyped=tuple(
            sorted(
                name
                for name in new_types.keys() & old_types.keys()
                if new_types[name] != old_types[name]
            )
        ),
    )


def find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a field by its configured name, preferring an exact match to a case-insensitive one."""
    exact_matches = (field for field in schema if spelling(field.name) == name)
    return next(exact_matches, None) or next(
        (f for f in schema if f.name.lower() == name.lower()), None
    )


def column_named(rows: DataFrame, name: str) -> str:
    """Resolve a configured name to its column name, raising ConfigError if there is no match."""
    field = find_field(rows.schema, name)
    if field is None:
        raise ConfigError(
            f"the source has no column {name!r}: {get_data_schema(rows).names}"
        )
    return field.name


def align_column_names(rows: DataFrame, stored_schema: StructType | None) -> DataFrame:
    """Rename columns so that only exact name matches map to stored columns."""
    names = disambiguate_column_names(
        rows.columns, stored_schema.names if stored_schema else ()
    )
    return rows if names == rows.columns else rows.toDF(*names)


def widen_schema(stored: StructType, incoming: StructType) -> StructType:
    """Merge two schemas: stored columns first, with types widened as needed, then new columns."""
    fields = []
    for field in stored:
        incoming_field = find_field(incoming, field.name) or field
        fields.append(
            StructField(
                field.name,
                _widen_type(field.name, field.dataType, incoming_field.dataType),
            )
        )
    fields += [field for field in incoming if find_field(stored, field.name) is None]
    return StructType(fields).toNullable()


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null."""

    def conform_column(target_field: StructField) -> Column | str:
        field = find_field(rows.schema, target_field.name)
        if field is None:
            return lit(None).cast(target_field.dataType).alias(target_field.name)
        if field.simpleString() == target_field.simpleString():
            return quoted(field.name)
        return cast_nested(
            named(field.name), field.dataType, target_field.dataType
        ).alias(target_field.name)

    if rows.schema.simpleString() == schema.simpleString():
        return rows
    return rows.select(*map(conform_column, schema))


def retype_empty_columns(
    rows: DataFrame, stored_schema: StructType | None
) -> DataFrame:
    """Cast all-null string columns to their stored type, which the reader could not infer.

    The data is scanned only if a string column's type differs from its stored type.
    """
    retyped_cols = [
        column_named(rows, name)
        for name in find_drift(rows.schema, stored_schema).retyped
    ]
    string_cols = [
        name for name in retyped_cols if rows.schema[name].dataType == StringType()
    ]
    if not string_cols:
        return rows
    non_null_counts = rows.agg(*(F.count(named(name)) for name in string_cols)).first()
    all_null_cols = (
        name for name, count in zip(string_cols, non_null_counts) if count == 0
    )
    stored_types = {
        name: find_field(stored_schema, spelling(name)).dataType
        for name in all_null_cols
    }
    return rows.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in stored_types.items()}
    )


def cast_nested(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    cast: Callable[[Column, DataType], Column] = lambda value, data_type: value.cast(
        data_type
    ),
) -> Column:
    """Recursively apply `cast` to a nested column's leaf values, matching struct fields by name."""
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case StructType(), StructType():
            fields = []
            for target_field in target_type:
                if field := find_field(source_type, target_field.name):
                    field_value = cast_nested(
                        value[field.name], field.dataType, target_field.dataType, cast
                    )
                else:
                    field_value = lit(None).cast(target_field.dataType)
                fields.append(field_value.alias(target_field.name))
            return when(value.isNotNull(), struct(*fields))
        case ArrayType(elementType=old_type), ArrayType(elementType=new_type):
            return transform(
                value, lambda item: cast_nested(item, old_type, new_type, cast)
            )
        case MapType(valueType=old_type), MapType(valueType=new_type):
            return transform_values(
                value, lambda _, item: cast_nested(item, old_type, new_type, cast)
            )
    return cast(value, target_type)


def _widen_type(name: str, stored: DataType, incoming: DataType) -> DataType:
    match stored, incoming:
        case StructType(), StructType():
            return widen_schema(stored, incoming)
        case ArrayType(), ArrayType():
            return ArrayType(
                _widen_type(name, stored.elementType, incoming.elementType)
            )
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            return MapType(
                stored.keyType, _widen_type(name, stored.valueType, incoming.valueType)
            )
        case DecimalType(), DecimalType():
            scale = max(stored.scale, incoming.scale)
            precision = scale + max(
                data_type.precision - data_type.scale
                for data_type in (stored, incoming)
            )
            if precision <= 38:
                return DecimalType(precision, scale)
        case DecimalType(), IntegerType() | LongType():
            return _widen_type(name, stored, DecimalType(20, 0))
        case IntegerType() | LongType(), DecimalType():
            return _widen_type(name, DecimalType(20, 0), incoming)
        case (_, NullType()) | (DoubleType(), LongType()):
            return stored
        case StringType(), NumericType() | BooleanType():
            return stored
        case _ if stored == incoming:
            return stored
    for chain in _TYPE_PROMOTIONS:
        if stored in chain and incoming in chain:
            return max(stored, incoming, key=chain.index)
    raise SchemaConflict(
        f"column {name} is stored as {stored.simpleString()} but came as {incoming.simpleString()}"
    )
