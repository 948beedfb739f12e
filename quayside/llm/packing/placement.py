"""Assign each piece a sequence and offset using a single corpus-wide packing plan."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.frames import from_records
from quayside.llm.common.workspace import stored
from quayside.llm.packing.layouts import Layout, plan_layouts

_PIECES_PER_SLICE = 1_000
_MAX_SLICES = 1 << 16
_SLOT_SCHEMA = "size long, first long, stop long, sequence long, each long, at long"


def pack_pieces(
    pieces: DataFrame, capacity: int, n_groups: int = 512, small_fraction: float = 0.25
) -> DataFrame:
    """Pack rows by `length`, adding a sequence_id and offset that both start at 0 and have no gaps.

    Pieces longer than `small_fraction` of the capacity are rounded to at most `n_groups` sizes.
    Only the length histogram is collected to the driver, and the size of the broadcast plan is also
    bounded by the capacity. Duplicate rows get distinct positions, and existing sequence_id and
    offset columns are replaced. Raises ValueError if a length is null or outside [1, capacity].
    """
    row = struct("*").alias("row")
    row_id = monotonically_increasing_id().alias("serial")
    pieces = stored(pieces.drop("sequence_id", "offset").select("length", row, row_id))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    layouts = plan_layouts(counts, capacity, n_groups, small_fraction)
    slots = from_records(pieces.sparkSession, _generate_slots(layouts), _SLOT_SCHEMA)
    index = col("number")
    first = col("first")
    size = col("size")
    join_condition = [col("length") == size, index >= first, index < col("stop")]
    return (
        _number_pieces(pieces, counts)
        .join(broadcast(slots), join_condition)
        .select(
            "row.*",
            expr("sequence + (number - first) DIV each").alias("sequence_id"),
            (col("at") + (index - first) % col("each") * size).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence_id with its token ids and its pieces' doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _generate_slots(layouts: Iterable[Layout]) -> Iterator[dict[str, int]]:
    """Yield records that map ranges of per-length piece indices to sequences and offsets."""
    next_index: Counter = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.slots:
            first = next_index[length]
            stop = next_index[length] + n_pieces * layout.sequences
            yield dict(
                size=length,
                first=first,
                stop=stop,
                sequence=sequence_id,
                each=n_pieces,
                at=offset,
            )
            next_index[length] = stop
            offset += n_pieces * length
        sequence_id += layout.sequences


def _number_pieces(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, salting frequent lengths to avoid partition skew."""
    bucket_records = (
        {"length": length, "slices": min(-(-count // _PIECES_PER_SLICE), _MAX_SLICES)}
        for length, count in counts.items()
    )
    bucket_counts = from_records(
        pieces.sparkSession, bucket_records, "length long, slices long"
    )
    salt = pmod(xxhash64("serial"), col("slices"))
    salted = pieces.join(broadcast(bucket_counts), "length").withColumn("slice", salt)
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - col(
        "count"
    )
    bucket_sizes = salted.groupBy("length", "slice").count()
    offsets = bucket_sizes.select("length", "slice", offset.alias("earlier"))
    bucket_window = Window.partitionBy("length", "slice").orderBy("serial")
    index = col("earlier") + row_number().over(bucket_window) - 1
    return salted.join(offsets, ["length", "slice"]).select(
        "length", "row", index.alias("number")
    )
