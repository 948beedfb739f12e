"""Read JSON folders: one object per line, or one document with an array of records per file.

Text that is not exactly one complete object is malformed, and all its fields are discarded. In a
well-formed object, missing fields and values that do not match their type are null. Spark's reader
cannot distinguish these two cases, so the text is validated before it is parsed.

Dates and TIMESTAMP_NTZ values follow the CSV parsing rules, because Spark's JSON reader would
accept "7" as a date and lose a timestamp that ends in Z. A field declared as a string accepts only
JSON strings; one inferred as a string, due to mixed value types, holds the JSON text of any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from quayside.errors import NoValidRows
from quayside.frames import as_schema
from quayside.functions.columns import (
    FILE_COL,
    MALFORMED_COL,
    POSITION_COL,
    named,
    quoted,
)
from quayside.functions.parsing import try_parse
from quayside.operators.schema import cast_nested
from quayside.sources.files import FileNames, SourceFolder

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": MALFORMED_COL}
_TEXT = "__text"
_STRING_ARRAY_TYPE = ArrayType(StringType())


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    files: FileNames = None,
) -> DataFrame:
    """Read one row per non-blank line, with FILE_COL, POSITION_COL and MALFORMED_COL."""
    folder = SourceFolder(spark, path, files)
    lines = folder.rows(folder.load(spark.read.format("text").option("lineSep", "\n")))
    record_schema = (
        as_schema(schema) if schema else infer_schema(folder, multi_line=False)
    )
    return _parse_records(
        lines.filter(col("value").rlike(r"\S")), record_schema, bool(schema)
    ).drop(_TEXT)


def read_json_pages(
    spark: SparkSession,
    path: str,
    records_field: str,
    schema: StructType | str | None = None,
    files: FileNames = None,
) -> DataFrame:
    """Read one row per element of each file's `records_field`, along with the file's other fields.

    `schema` describes a whole page. Each unparseable page or non-object element produces one row
    with MALFORMED_COL set.
    """
    folder = SourceFolder(spark, path, files)
    pages = folder.rows(
        folder.load(spark.read.format("text").option("wholetext", True)), row="0L"
    )
    page_schema = as_schema(schema) if schema else infer_schema(folder, multi_line=True)
    return parse_page_records(pages, records_field, page_schema, declared=bool(schema))


def parse_page_records(
    pages: DataFrame, records_field: str, schema: StructType, declared: bool
) -> DataFrame:
    """Parse the JSON pages in the `value` column into records, with FILE_COL and POSITION_COL."""
    array_type = (
        schema[records_field].dataType if records_field in schema.names else None
    )
    if not isinstance(array_type, ArrayType) or not isinstance(
        array_type.elementType, StructType
    ):
        raise NoValidRows(f"no page has a list of records named {records_field!r}")
    record_type = array_type.elementType
    read_schema = _to_read_type(array_type.elementType, declared)
    envelope_schema = StructType(
        [f for f in schema if f.name not in (records_field, *record_type.names)]
    )
    envelope_cols = [quoted(name) for name in envelope_schema.names]
    element_types = {"text": StringType(), "any": VariantType(), "record": read_schema}
    arrays = {
        name: extract_json_array(col(_TEXT), records_field, dtype)
        for name, dtype in element_types.items()
    }
    zipped = arrays_zip(
        *(coalesce(array, F.array()).alias(name) for name, array in arrays.items())
    )
    elements = (
        _parse_records(pages, envelope_schema, declared)
        .select("*", posexplode_outer(zipped).alias("__index", "__element"))
        .filter(f"__index IS NOT NULL OR {MALFORMED_COL} IS NOT NULL")
    )
    text, variant, record = (col("__element")[name] for name in element_types)
    is_object = text.startswith("{") & _variant_to_string(variant).isNull()
    # One non-object element nulls the whole array, so fall back to parsing elements individually.
    record = when(is_object, coalesce(record, from_json(text, read_schema, _OPTIONS)))
    malformed_text = when(is_object, None).otherwise(
        coalesce(MALFORMED_COL, text, lit("null"))
    )
    records = elements.select("*", explode(F.array(record)).alias("__record"))
    return records.select(
        *(_convert_field(col("__record"), read_schema, field) for field in record_type),
        *envelope_cols,
        FILE_COL,
        struct(POSITION_COL, "__index").alias(POSITION_COL),
        malformed_text.alias(MALFORMED_COL),
    )


def extract_json_array(
    page: Column, name: str, element_type: DataType = StringType()
) -> Column:
    """Extract the named array field from a JSON object, or null if it is not an array."""
    return from_json(page, StructType().add(name, ArrayType(element_type)), _OPTIONS)[
        name
    ]


def is_single_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    Parsers stop after the first value, so the text is wrapped in an array with its own hash as a
    sentinel. That is the second and last element only if the object is complete and nothing follows.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        _STRING_ARRAY_TYPE,
        _OPTIONS,
    )
    return text.rlike(r"^\s*\{") & F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def infer_schema(folder: SourceFolder, multi_line: bool) -> StructType:
    """Infer the schema from all well-formed objects in the selected files, in a single pass."""
    paths = [file.path for file in folder.chosen_files]
    reader = folder.spark.read.format("json").options(**_OPTIONS, multiLine=multi_line)
    inferred_fields = folder.scan(reader, paths).schema if paths else []
    return StructType(
        [field for field in inferred_fields if field.name != MALFORMED_COL]
    )


def _parse_records(df: DataFrame, schema: StructType, declared: bool) -> DataFrame:
    """Return the fields parsed from `value`, any partition columns, and _TEXT if well-formed."""
    # Generators evaluate their input once per row, however often its fields are used.
    valid_text = when(is_single_json_object(col("value")), col("value"))
    validated_df = df.select("*", explode(F.array(valid_text)).alias(_TEXT))
    read_schema = _to_read_type(schema, declared)
    parsed_df = validated_df.select(
        "*",
        when(col(_TEXT).isNull(), col("value")).alias(MALFORMED_COL),
        explode(F.array(from_json(_TEXT, read_schema, _OPTIONS))).alias("__object"),
    )
    partition_cols = set(df.columns) - {"value"}

    def cast_field(field: StructField) -> Column:
        if field.name in partition_cols:
            return named(field.name).cast(field.dataType)
        return _convert_field(col("__object"), read_schema, field)

    return parsed_df.select(
        *map(cast_field, schema), FILE_COL, POSITION_COL, MALFORMED_COL, _TEXT
    )


def _convert_field(
    parsed: Column, read_schema: StructType, field: StructField
) -> Column:
    def parse_variant(value: Column, data_type: DataType) -> Column:
        return try_parse(_variant_to_string(value), data_type)

    value = parsed[field.name]
    source_type = read_schema[field.name].dataType
    return cast_nested(value, source_type, field.dataType, parse_variant).alias(
        field.name
    )


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _to_read_type(data_type: DataType, declared: bool) -> DataType:
    """Replace types that accept only JSON strings with VARIANT, which preserves the JSON type."""
    match data_type:
        case DateType() | TimestampNTZType():
            return VariantType()
        case StringType() if declared:
            return VariantType()
        case ArrayType():
            return ArrayType(_to_read_type(data_type.elementType, declared))
        case StructType():
            fields = (
                StructField(f.name, _to_read_type(f.dataType, declared))
                for f in data_type
            )
            return StructType(list(fields))
    return data_type
