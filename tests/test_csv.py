import datetime
import logging
import math

import numpy as np
import pytest

from tabweave import cli
from tabweave.execution import session_options
from tabweave.plans import csv_input
from tabweave.settings import ModelSettings, RunSettings
from tabweave.sources import uploads
from tabweave.sources.csv_files import UnreadableInput, read_csv, read_landing_folder
from tabweave.sources.output import OutputFolder
from tabweave.sources.synthetic import generate_demo_table
from tabweave.sources.tables import VALUE_COLUMNS, create_small_table
from tests import brute_force
from tests.support import INF, assert_same_rows, collect_as_dict, physical_plan

# Synthetic, deliberately malformed CSV lines, each mapped to its three expected values.
DIRTY_LINES = {
    "1,-2.5,+.5e1": (1.0, -2.5, 5.0),
    ' 1. ,"2",3,surplus': (1.0, 2.0, 3.0),
    "Inf,-Inf": (INF, -INF, None),
    '"1,5",,7': (None, None, 7.0),
    "NA,\N{MINUS SIGN}1,1.2.3": (None, None, None),
    "1d,0x1p3,infinity": (None, None, None),
    "nan,\t1,\N{ARABIC-INDIC DIGIT ONE}": (None, None, None),
    '"say ""a,b""",\\,9': (None, None, 9.0),
    '4,"5,6': (4.0, None, None),
    '4,"5': (4.0, 5.0, None),
    "a,b,c": (None, None, None),
    "# a comment": (None, None, None),
    "x" * 30_000 + ",8": (None, 8.0, None),
    "6" + "," * 300_000: (6.0, None, None),
    '"6"' + "," * 300_000: (6.0, None, None),
    "\t": (None, None, None),
    "1\r2,3": (None, 3.0, None),
}


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def make_upload_tables(spark, files):
    """Build the upload file and line tables from ``files``, a mapping of file id to ``(has_header, lines)``."""
    file_rows = [
        (file_id, "input", has_header) for file_id, (has_header, _) in files.items()
    ]
    line_rows = [
        (file_id, *line)
        for file_id, (_, lines) in files.items()
        for line in enumerate(lines, 1)
    ]
    return (
        create_small_table(
            spark, file_rows, "file_id bigint, folder string, has_header boolean"
        ),
        create_small_table(
            spark,
            [*reversed(line_rows), (999, 1, "1,2,3")],
            "file_id bigint, line_no bigint, line_text string",
        ),
    )


@pytest.mark.parametrize("source", ["landing folder", "upload tables"])
def test_malformed_lines_are_parsed_into_typed_rows(spark, tmp_path, source):
    files = {
        1: (True, ["a,b,c", "", *DIRTY_LINES, "   "]),
        2: (False, ["7,8,9", "7,8,9"]),
    }
    if source == "landing folder":
        write(tmp_path / "with_header" / "1-größe mai.csv", *files[1][1])
        write(tmp_path / "no_header" / "2.csv", *files[2][1])
        df = read_landing_folder(spark, str(tmp_path), "abc")
    else:
        df = uploads.parse_data_lines(
            uploads.filter_data_lines(*make_upload_tables(spark, files)), "abc"
        )

    expected = [(1, *values) for values in DIRTY_LINES.values()] + [
        (2, 7.0, 8.0, 9.0)
    ] * 2
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def test_unreadable_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(UnreadableInput, match="does not exist"):
        csv_input.csv_load(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="No input"):
        csv_input.csv_load(spark, "")


def test_read_csv_infers_schema(spark, tmp_path):
    write(tmp_path / "mixed.csv", "n,x,day,note", '1,NaN,2025-03-01,"a, ""b"""')
    row = read_csv(spark, str(tmp_path)).first()
    assert (row.n, math.isnan(row.x), row.day, row.note) == (
        1,
        True,
        datetime.date(2025, 3, 1),
        'a, "b"',
    )
    assert read_csv(spark, str(tmp_path), header=False).columns == [
        "_c0",
        "_c1",
        "_c2",
        "_c3",
    ]


def test_export_and_load_round_trip(spark, output, caplog):
    df = generate_demo_table(spark, 100, num_partitions=3).select(*VALUE_COLUMNS)
    with caplog.at_level(logging.INFO, "tabweave"):
        csv_input.csv_load(
            spark, output.export("demo", df, "csv", header="true"), output.path
        )
    assert_same_rows(output.read("csv_load/rows").drop("file_id"), df)
    assert "100 rows, 17 columns" in caplog.text


def test_schema_inference_picks_narrowest_compatible_type(spark):
    cases = [
        ("int", " +7 ", "-2147483648"),
        ("int", "", '"007"'),
        ("bigint", "1", "2147483648"),
        ("decimal", "1", "9" * 38),
        ("double", "1", "9" * 39),
        ("double", "NaN", "1e-3"),
        ("boolean", "TRUE", "false"),
        ("date", "2024-02-29", ""),
        ("timestamp", "2025-03-01", "2025-03-30 02:30:00"),
        ("string", "2025-02-30", ""),
        ("string", "2025-03-01 25:00:00", ""),
        ("string", "1", "true"),
        ("string", "", " "),
    ]
    expected_types, *rows = zip(*cases)
    files = {
        1: (False, [",".join(rows[0]), ",".join(rows[1]) + ",surplus"]),
        2: (True, ["  ", '"a,""b""", c,', "1"]),
        3: (True, []),
    }

    schemas_df = uploads.infer_schemas(*make_upload_tables(spark, files))

    assert sorted(schemas_df.collect()) == [
        *(
            (1, position, f"_c{position}", data_type)
            for position, data_type in enumerate(expected_types)
        ),
        (2, 0, 'a,"b"', "int"),
        (2, 1, " c", "string"),
        (2, 2, "", "string"),
    ]


def test_csv_to_feature_importance_is_idempotent(spark, output):
    folder = output.export(
        "demo",
        generate_demo_table(spark, 2000).select(*VALUE_COLUMNS),
        "csv",
        header="true",
    )
    for _ in range(2):
        csv_input.csv_to_feature_importance(spark, folder, output.path)
    ranking_df = output.read("csv_to_feature_importance/importance")
    assert (
        ranking_df.count()
        == output.read_graph("csv_to_feature_importance/feature_graph").vertices.count()
        == 16
    )
    assert collect_as_dict(ranking_df, "position", "feature")[1] == "feature_15"


def test_csv_to_model_trains_and_saves_model(spark, output):
    folder = output.export(
        "demo",
        generate_demo_table(spark, 1500).select(*VALUE_COLUMNS),
        "csv",
        header="true",
    )

    summary = csv_input.csv_to_model(
        spark, folder, output.path, RunSettings(model=ModelSettings(num_trees=12))
    ).first()

    output = OutputFolder(spark, output.path, "csv_to_model")
    features_df = output.read("feature_matrix")
    rows_per_fold = collect_as_dict(output.read("fold_errors"), "fold", "num_rows")
    assert (summary.rows_loaded, summary.num_edges) == (
        1500,
        output.read_graph("feature_graph").edges.count(),
    )
    assert summary.rows_clean == features_df.count() == sum(rows_per_fold.values())
    assert len(features_df.columns) == 144 and sorted(rows_per_fold) == [0, 1, 2, 3, 4]
    assert summary.cv_rmse <= 0.7 * summary.target_std
    assert len(output.read_model("model").trees()) == 12
    assert (
        list(output.read_model("model").features) == features_df.drop("target").columns
    )


def test_stream_ingest_processes_each_file_exactly_once_across_runs(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    complete_line = ",".join(["1"] * 16)
    write(
        landing_dir / "with_header" / "1.csv",
        ",".join(VALUE_COLUMNS),
        complete_line,
        "1,2",
    )
    assert csv_input.stream_csv_ingest(
        spark, str(landing_dir), output.path
    ).collect() == [(1, 2, 1)]

    write(landing_dir / "no_header" / "2.csv", complete_line, "", complete_line)
    assert sorted(
        csv_input.stream_csv_ingest(spark, str(landing_dir), output.path).collect()
    ) == [(1, 2, 1), (2, 2, 2)]
    assert output.read("stream_csv_ingest/rows").count() == 4


@pytest.mark.parametrize(
    "job", [csv_input.csv_load, csv_input.stream_csv_ingest], ids=["batch", "stream"]
)
def test_irregular_landing_folder_loads_without_data_loss(spark, tmp_path, output, job):
    landing_dir = tmp_path / "landing"
    write(landing_dir / "with_header" / "1.csv", "", "1", "\t")
    write(landing_dir / "no_header" / "2.csv", "\ufeff2\r", "3" + "," * 200_000)
    write(landing_dir / "zimnax-6.csv", "a", "4")
    write(landing_dir / "deeper" / "down" / "other.csv", "a", "5")

    job(spark, str(landing_dir), output.path)

    rows = output.read(f"{job.__name__}/rows").select("feature_1", "file_id").collect()
    file_id_by_value = dict(rows)
    assert len(rows) == 6 and [
        file_id_by_value[value] for value in (1, None, 2, 3)
    ] == [1, 1, 2, 2]
    assert len({None, 1, 2, file_id_by_value[4], file_id_by_value[5]}) == 5


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    write(tmp_path / "1.csv", "a", *map(str, range(3000)))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = read_landing_folder(spark, str(tmp_path), "a")
    assert (
        sorted(row.a for row in df.collect()) == list(range(3000))
        and df.rdd.getNumPartitions() > 5
    )
    assert "Arrow" not in physical_plan(df) and "Python" not in physical_plan(df)


def test_header_detection_uses_relative_path_and_rows_are_counted_per_file(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "no_header" / "größe mai"
    write(landing_dir / "2025-01.csv", "a", "1")
    write(landing_dir / "2025-02.csv", "a", "2", "3")
    write(landing_dir / "old" / "no_header" / "7.csv", "4", "5", "6")
    assert sorted(
        row.a for row in read_landing_folder(spark, str(landing_dir), "a").collect()
    ) == [1, 2, 3, 4, 5, 6]
    counts = collect_as_dict(
        csv_input.stream_csv_ingest(spark, str(landing_dir), output.path),
        "file_id",
        "rows_loaded",
    )
    assert sorted(counts.values()) == [1, 2, 3] and counts[7] == 3

    write(landing_dir / "old" / "_export.csv", "a", "8")
    for job in (csv_input.csv_load, csv_input.stream_csv_ingest):
        with pytest.raises(UnreadableInput, match="_export.csv"):
            job(spark, str(landing_dir))


def test_csv_scan_preserves_column_names_and_infers_types(spark, tmp_path, output):
    header = "n,big,huge,x,ok,day,at,a.note"
    write(
        tmp_path / "in" / "a.csv",
        header,
        f"1,3000000000,{'9' * 22},Inf,TRUE,2025-03-01,2025-03-01 10:00:00,x",
    )
    write(tmp_path / "in" / "b.csv", "", header, " 2 ,1,1,1" + "," * 200_000)
    df = csv_input.csv_scan(spark, str(tmp_path / "in"), output.path)
    expected_types = [
        "int",
        "bigint",
        "decimal(38,0)",
        "double",
        "boolean",
        "date",
        "timestamp",
        "string",
    ]
    assert df.dtypes == list(zip(header.split(","), expected_types))
    assert sorted(row[:5] for row in df.collect()) == [
        (1, 3 * 10**9, 10**22 - 1, INF, True),
        (2, 1, 1, 1.0, None),
    ]


def test_upload_importance_ranks_features_using_per_file_schemas(
    spark, tmp_path, output
):
    rng = np.random.default_rng(0)

    def make_numeric_lines(num_rows, num_columns):
        signal = rng.standard_t(5, (num_rows, 3)) @ rng.normal(size=(3, num_columns))
        return [
            ",".join(map(str, row)) for row in signal + rng.normal(size=signal.shape)
        ]

    files = {
        1: (
            True,
            [
                "",
                'a,target,"b,c",a,d,site,empty',
                *(f"{line},x," for line in make_numeric_lines(200, 5)),
                "1,1,1,1,1,,",
            ],
        ),
        2: (
            False,
            [*make_numeric_lines(150, 20), "NaN" + ",1" * 19, "Inf" + ",1" * 25],
        ),
        3: (False, [",".join(["1"] * 500)]),
        4: (True, ["x,y", "1,", ",2"]),
        5: (True, ["only,names"]),
        6: (True, ["target,note", "Inf,a", "2,b"]),
    }
    for file_id, (has_header, lines) in files.items():
        write(
            tmp_path
            / "in"
            / ("" if has_header else "no_header")
            / f"{file_id} upload.csv",
            *lines,
        )

    cli.main(["csv_upload_importance", str(tmp_path / "in"), "--output", output.path])

    expected = [
        (file_id, *row)
        for file_id, file in files.items()
        for row in brute_force.compute_csv_importance(*file)
    ]
    ranking = sorted(output.read("csv_upload_importance/result").collect())
    assert ranking == list(map(pytest.approx, expected))
    graph = output.read_graph("csv_upload_importance/feature_graphs")
    assert (graph.vertices.count(), graph.edges.count()) == (
        len(ranking),
        sum(row.num_links for row in ranking),
    )
    rows_per_file = collect_as_dict(
        output.read("csv_upload_importance/cleaning_report"), "file_id", "rows_loaded"
    )
    assert rows_per_file == {1: 201, 2: 152, 3: 1, 4: 2, 6: 2}
