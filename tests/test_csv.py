"""Tests for reading CSV folders. The malformed records are synthetic."""

import gzip
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside import SourceConfig, Target, watch_source
from quayside.errors import SourceNotFound
from quayside.frames import as_schema
from quayside.functions.columns import (
    FILE_COL,
    MALFORMED_COL,
    POSITION_COL,
    get_data_schema,
)
from quayside.sources.csv import read_csv
from quayside.sources.csv_files import SplitStrategy, group_files
from quayside.sources.files import FEW_FILES, SourceFolder
from quayside.sources.text_types import ColumnTypes
from tests.compare import collect_in_arrival_order, collect_sorted_tuples

NO_TYPE_INFERENCE = ColumnTypes(infer=False)


def get_column_types(df) -> list[str]:
    return [field.dataType.simpleString() for field in get_data_schema(df)]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    ("header_end", "line_end"), list(product(["\n", "\r\n"], repeat=2))
)
def test_parses_nulls_quotes_and_ragged_records(
    spark, land, header_end, line_end, strict
):
    lines = [
        ',""',
        "null,NULL",
        ' x ,"1,\\"2\\""',
        "",
        "short",
        "1,2,extra",
        "3,",
        "4,null",
    ]
    path = land("in", {"f.csv": f"a,b{header_end}{line_end.join(lines)}{line_end}"})
    assert collect_in_arrival_order(
        read_csv(spark, path, types=NO_TYPE_INFERENCE, strict=strict)
    ) == [
        (None, ""),
        (None, "NULL"),
        (" x ", '1,"2"'),
        ("short", None),
        ("1", "2"),
        ("3", None),
        ("4", None),
    ]


# Maps each raw CSV record to its expected parsed row.
PLAIN_RECORDS = {
    "1,a,b\n": (1, "a", "b"),
    '2,"c,\\"",d\r\n': (2, 'c,"', "d"),
    "3,e￿,﷐﷒￿\n": (3, "e￿", "﷐﷒￿"),
    '\r\n4,"",null\r\n': (4, "", None),
}
ALL_RECORDS = PLAIN_RECORDS | {
    '5,"\r","f\r"\n': (5, "\r", "f\r"),
    '6,"g\r\nh","i\n"\r\n': (6, "g\r\nh", "i\n"),
    "7,j\rk,l": (7, "j\rk", "l"),
}


@pytest.mark.parametrize(
    ("way", "records"),
    [
        *(
            (way, ALL_RECORDS)
            for way in ("whole", "strict", "cut", "cut strict", "many", "stream")
        ),
        ("cut", PLAIN_RECORDS),
        ("cut strict", PLAIN_RECORDS),
    ],
)
def test_all_read_modes_return_same_rows(
    spark, land, warehouse, sources, set_conf, way, records
):
    header = "n,x,y\r\n"
    schema = "n INT, x STRING, y STRING"
    extra_files = {f"{i}.csv": header for i in range(FEW_FILES if way == "many" else 0)}
    path = land("in", {"f.csv": header + "".join(records), **extra_files})
    if "cut" in way:
        set_conf("spark.sql.files.maxPartitionBytes", 24)
        (group,) = group_files(SourceFolder(spark, path), ",", by_header=True)
        assert group.cut is (
            SplitStrategy.LINES if records is PLAIN_RECORDS else SplitStrategy.STITCHED
        )
    if way == "stream":
        settings = {
            "source_type": "csv",
            "source_path": path,
            "declared_schema": schema,
        }
        config = SourceConfig(Target("t"), load_type="append", **settings)
        watch_source(warehouse, sources, config).awaitTermination()
        df = warehouse.table(config.target).read()
    else:
        df = read_csv(spark, path, types=ColumnTypes(schema), strict="strict" in way)
    valid_df = df.filter(f"{MALFORMED_COL} IS NULL") if "strict" in way else df
    assert collect_sorted_tuples(valid_df, "n", "x", "y") == list(records.values())


def test_embedded_newlines_are_preserved_for_any_line_ending(spark, land):
    files = {
        "1.csv": 'text\n"a\r\nb"\n',
        "2.csv": '"text"\r\n"a\r\nb"\r\n',
        "3.csv.gz": gzip.compress(b'text\r\n"a\r\nb"\nc\n'),
    }
    df = read_csv(spark, land("in", files))
    assert collect_in_arrival_order(df) == [*[("a\r\nb",)] * 3, ("c",)]


def test_infers_first_type_compatible_with_all_values(spark, land):
    expected_types = {
        ("1", "-2147483648"): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "1.5e3"): "double",
        ("2024-02-29", ""): "date",
        ("2024-03-31 02:30:00", "null"): "timestamp_ntz",
        ("2024-02-29", "2023-02-29"): "string",
        ("2024-02-29", "2024-02-29 00:00:00"): "string",
        ("1", " 2"): "string",
        ("", "null"): "string",
    }
    header = ",".join(f"c{i}" for i in range(len(expected_types)))
    repeated_line, last_line = (",".join(values) for values in zip(*expected_types))
    # The value that determines the type appears well beyond the initial inference sample.
    path = land(
        "in",
        {
            "1.csv": "\n".join([header, *[repeated_line] * 50]),
            "2.csv": f"{header}\n{last_line}",
        },
    )
    assert get_column_types(read_csv(spark, path)) == list(expected_types.values())


def test_inference_preserves_compatible_stored_types(spark, land):
    path = land("in", {"f.csv": "code,day,n,amount\n007,,3000000000,2\n"})
    stored_schema = as_schema("code STRING, day DATE, n INT, amount DOUBLE")
    df = read_csv(spark, path, types=ColumnTypes(stored=stored_schema))
    assert get_column_types(df) == ["string", "date", "bigint", "double"]
    assert collect_in_arrival_order(df) == [("007", None, 3_000_000_000, 2.0)]


def test_type_hints_override_inference_only_for_hinted_columns(spark, land):
    path = land("in", {"f.csv": "code,n\n007,1\n"})
    df = read_csv(spark, path, types=ColumnTypes(hints="code STRING, absent INT"))
    assert collect_in_arrival_order(df) == [("007", 1)]


def test_each_file_is_parsed_with_its_own_header(spark, land):
    files = {
        "1.csv": "id,a.b\n1,x\n",
        "2.csv": "new,a.b,id\nn,y,2\n",
        "3.csv": "id\n3\n",
    }
    df = read_csv(spark, land("in", files))
    assert get_data_schema(df).names == ["id", "a.b", "new"]
    assert collect_in_arrival_order(df) == [
        (1, "x", None),
        (2, "y", "n"),
        (3, None, None),
    ]


def test_header_matching_is_case_sensitive(spark, land):
    path = land("in", {"1.csv": "id,tier\n1,x", "2.csv": "Tier,id,tier\ny,2,z"})
    df = read_csv(spark, path)
    assert get_data_schema(df).names == ["id", "tier", "Tier~case1"]
    assert collect_in_arrival_order(df) == [(1, "x", None), (2, "z", "y")]
    declared_schema_df = read_csv(spark, path, types=ColumnTypes("tier STRING, ID INT"))
    assert collect_in_arrival_order(declared_schema_df) == [("x", None), ("z", None)]


def test_by_position_uses_only_first_header(spark, land):
    path = land("in", {"1.csv": "id,name\n1,x", "2.csv": "Nummer,id\n2,y"})
    df = read_csv(spark, path, by_position=True)
    assert get_data_schema(df).names == ["id", "name"]
    assert collect_in_arrival_order(df) == [(1, "x"), (2, "y")]


def test_parses_headers_with_quotes_or_byte_order_mark(spark, land):
    path = land("in", {"1.csv": '\ufeff"id","a,b"\n1,x\n', "2.csv": "\ufeffid\n2\n"})
    df = read_csv(spark, path)
    assert get_data_schema(df).names == ["id", "a,b"]
    assert collect_in_arrival_order(df) == [(1, "x"), (2, None)]


def test_first_line_is_data_when_header_is_disabled(spark, land):
    path = land("in", {"f.tsv": "t1\t2024-03-31 02:30:00\nt2\n"})
    df = read_csv(spark, path, delimiter=r"\t", header=False)
    assert get_data_schema(df).names == ["_c0", "_c1"]
    assert collect_in_arrival_order(df) == [
        ("t1", datetime(2024, 3, 31, 2, 30)),
        ("t2", None),
    ]


def test_arrival_order_follows_file_names_not_file_sizes(spark, land):
    files = {
        "1 a+%.csv": "n\n1\n",
        "2.csv": "n\n" + "2\n" * 500 + "3\n",
        "3[x].csv": "n\n4\n",
    }
    df = read_csv(spark, land("in", files))
    assert collect_in_arrival_order(df) == [(1,), *[(2,)] * 500, (3,), (4,)]
    assert {name for (name,) in collect_sorted_tuples(df, FILE_COL)} == files.keys()


def test_reads_compressed_files_and_skips_empty_and_hidden_files(spark, land):
    compressed = gzip.compress(b"a,b\n1,x\n")
    files = {"1.csv.gz": compressed, "2.csv": "", "3.csv": "b,a\ny,2", "_log": "?"}
    assert collect_in_arrival_order(read_csv(spark, land("in", files))) == [
        (1, "x"),
        (2, "y"),
    ]


def test_discovers_partition_columns(spark, land):
    path = land(
        "in", {"day=2024-04-01/a.csv": "n\n1\n", "day=2024-04-02/b.csv": "n\n2\n"}
    )
    assert collect_in_arrival_order(read_csv(spark, path)) == [
        (1, date(2024, 4, 1)),
        (2, date(2024, 4, 2)),
    ]


def test_files_with_same_name_are_ordered_by_folder(spark, land):
    row_counts = {1: 5, 2: 99, 3: 1}
    files = {
        f"day={day}/export.csv": "n\n" + f"{day}\n" * count
        for day, count in row_counts.items()
    }
    actual = collect_in_arrival_order(read_csv(spark, land("in", files)))
    assert actual == sorted(actual)


@pytest.mark.parametrize(
    ("within", "names"), [("a/1.csv", ["1.csv"]), ("*/1.csv", ["a/1.csv", "b/1.csv"])]
)
def test_accepts_file_path_or_glob_pattern(spark, land, within, names):
    path = land("ä ö", dict.fromkeys(["a/1.csv", "a/2.csv", "b/1.csv"], "n\n1"))
    assert collect_sorted_tuples(
        read_csv(spark, f"file://{path}/{within}"), FILE_COL
    ) == [(n,) for n in names]


def test_reads_only_selected_files(spark, land):
    path = land("in", {f"{i}.csv": f"n\n{i}\n" for i in range(4)})
    df = read_csv(spark, path, files=frozenset({"1.csv", "2.csv"}))
    assert collect_in_arrival_order(df) == [(1,), (2,)]


def test_missing_or_empty_folder_raises_source_not_found(spark, land):
    empty_folder = land("in", {})
    for path in (empty_folder, f"{empty_folder}/nowhere"):
        with pytest.raises(SourceNotFound):
            read_csv(spark, path)


def test_strict_mode_preserves_raw_text_of_malformed_records(spark, land):
    records = ["1,2.5", "2,", '3,"1,000"', "x,1", "5", "6,1,extra", "7,1e3"]
    path = land("in", {"f.csv": "\n".join(["id,amount", *records])})
    df = read_csv(
        spark, path, types=ColumnTypes("id BIGINT, amount DOUBLE"), strict=True
    )
    actual = df.orderBy(POSITION_COL).collect()
    assert [row[MALFORMED_COL] for row in actual] == [None, None, *records[2:]]
    assert [row.id for row in actual] == [1, 2, 3, None, 5, 6, 7]


@pytest.mark.parametrize(
    ("by_position", "second"), [(False, ("2", "y")), (True, ("y", "2"))]
)
def test_reads_folder_above_file_count_threshold(
    spark, land, monkeypatch, by_position, second
):
    for module in ("files", "csv_files"):
        monkeypatch.setattr(f"quayside.sources.{module}.FEW_FILES", 2)
    files = {"1 %.csv": "\na,b\n1,x", "2.csv": "b,a\ny,2", "3.csv": "\n\n", "4.csv": ""}
    df = read_csv(
        spark, land("in", files), by_position=by_position, types=NO_TYPE_INFERENCE
    )
    assert collect_in_arrival_order(df) == [("1", "x"), second]


def test_scan_ignores_files_added_after_listing(spark, land):
    folder = SourceFolder(spark, land("in", {f"{i}.csv": "n" for i in range(40)}))
    listed_paths = [file.path for file in folder.chosen_files]
    assert folder.scan(spark.read.format("text"), listed_paths).count() == 40
    land("in", {"late.csv": "an unchecked header"})
    assert folder.scan(spark.read.format("text"), listed_paths).count() == 40


def test_split_read_of_large_multiline_file_matches_whole_file_read(
    spark, land, set_conf
):
    # A doubled quote is not an escape: it ends the field, so the second entry is two records.
    records = [
        '1||5" disk|x',
        '2||"a""\n\n||b"',
        "",
        '3||"c\\\\"',
        '4||"\n"',
        "5",
    ] * 3000
    path = land("in", {"site=a/f.csv": "\n".join(["", 'n||"two\nlines"', *records])})
    unsplit_rows = collect_in_arrival_order(read_csv(spark, path, delimiter="||"))

    set_conf("spark.sql.files.maxPartitionBytes", "16k")
    (group,) = group_files(SourceFolder(spark, path), "||", by_header=True)
    assert group.cut is SplitStrategy.STITCHED and len(unsplit_rows) == 18_000
    assert (
        collect_in_arrival_order(read_csv(spark, path, delimiter="||")) == unsplit_rows
    )


def test_large_file_of_single_line_records_is_split_into_partitions(
    spark, land, set_conf
):
    path = land(
        "in", {"f.csv": "n,text\n" + "".join(f'{n},"a,b"\n' for n in range(900))}
    )
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    (group,) = group_files(SourceFolder(spark, path), ",", by_header=True)
    assert group.cut is SplitStrategy.LINES
    df = read_csv(spark, path)
    assert df.rdd.getNumPartitions() > 3
    assert collect_in_arrival_order(df) == [(n, "a,b") for n in range(900)]


@given(
    texts=st.lists(st.text('a,"\n ', max_size=150), min_size=8, max_size=25),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_parses_multiline_records_across_block_boundaries(
    spark, tmp_path_factory, set_conf, texts, line_end
):
    records = list(enumerate(["\n".join(["longer than a block"] * 45), *texts]))
    escaped_records = ((n, text.replace('"', '\\"')) for n, text in records)
    content = "n,text\n" + "".join(f'{n},"{text}"\n' for n, text in escaped_records)
    folder = tmp_path_factory.mktemp("in")
    (folder / "f.csv").write_bytes(content.replace("\n", line_end).encode())
    set_conf("spark.sql.files.maxPartitionBytes", 100)

    (group,) = group_files(SourceFolder(spark, str(folder)), ",", by_header=True)
    assert group.cut is SplitStrategy.STITCHED
    df = read_csv(spark, str(folder), types=ColumnTypes("n INT, text STRING"))
    assert collect_in_arrival_order(df) == [
        (n, text.replace("\n", line_end)) for n, text in records
    ]
