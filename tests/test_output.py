from pathlib import Path
from types import SimpleNamespace

import pytest

from tabweave import cli, execution
from tabweave.settings import RunSettings
from tabweave.sources import output as output_module
from tabweave.sources.tables import create_small_table
from tests.support import collect_as_dict


def ids(df):
    return sorted(row.id for row in df.collect())


def test_interrupted_write_is_not_visible_and_rerun_replaces_it(spark, output):
    def write_then_fail(path):
        spark.range(100, 105).write.parquet(path)
        raise InterruptedError

    output.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError):
        output.table("numbers").publish(write_then_fail)
    assert ids(output.read("numbers")) == [0, 1]

    output.write("numbers", spark.range(5, 8))
    assert ids(output.read("numbers")) == [5, 6, 7]


def test_write_preserves_unrelated_files(spark, output):
    note = Path(output.path) / "numbers" / "notes.txt"
    note.parent.mkdir(parents=True)
    note.write_text("keep me")
    output.write("numbers", spark.range(2))
    assert note.read_text() == "keep me" and ids(output.read("numbers")) == [0, 1]


def test_replayed_append_overwrites_previous_attempt(spark, output):
    table = output.table("numbers", spark.range(0).schema)
    assert ids(table.read()) == []
    for version, start in ((0, 0), (1, 10), (1, 20)):
        table.append(spark.range(start, start + 2), version)
    assert (ids(table.read()), ids(table.read(before=1))) == ([0, 1, 20, 21], [0, 1])


def test_upserts_keep_latest_row_and_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_PENDING_UPSERTS", 2)
    table = output.table("counts", key=["id"])
    for version, rows in enumerate([[(1, 1), (2, 1)], [(2, None)], [(3, 3)], [(1, 4)]]):
        table.upsert(create_small_table(spark, rows, "id int, n int"), version)
    assert collect_as_dict(table.read(), "id", "n") == {1: 4, 2: None, 3: 3}
    assert collect_as_dict(table.read(before=2), "id", "n") == {1: 1, 2: None}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert output.read("counts").count() == 3
    with pytest.raises(ValueError, match="several writes"):
        output.table("counts").location()


def test_streaming_table_rejects_other_writers(spark, output):
    output.table("edges").append(spark.range(2), 0)
    for conflicting_write in (
        lambda: output.table("edges").replace(spark.range(2).toDF("other"), 0),
        lambda: output.table("edges", key=["id"]).upsert(spark.range(2), 1),
        lambda: output.write("edges", spark.range(9)),
    ):
        with pytest.raises(ValueError, match="another writer"):
            conflicting_write()
    assert ids(output.read("edges")) == [0, 1]


def test_layers_are_compacted_without_rewriting_base(spark, output, monkeypatch):
    monkeypatch.setattr(output_module, "LAYERS_PER_FOLD", 2)
    tables = output_module.LayeredTables(spark, output.path, {"rows": ["id"]})
    tables.replace({"rows": spark.range(3)})
    for version, (added, removed) in enumerate(
        [(10, 0), (11, 10), (0, 1), (11, 11), (12, 99)], 1
    ):
        tables.add(
            {
                "rows": spark.range(added, added + 1),
                "removed": spark.range(removed, removed + 1),
            },
            version,
        )
    assert (ids(tables.read("rows")), ids(tables.read("rows", before=3))) == (
        [0, 2, 11, 12],
        [1, 2, 11],
    )
    folders = sorted(
        {Path(file).parents[1].name for file in tables.read("rows").inputFiles()}
    )
    assert folders == [
        "0000000000-000-full",
        "0000000004-001-part1",
        "0000000005-000-part5",
    ]


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        output.read("absent")


def test_output_defaults_to_session_shared_dir(spark):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or execution.get_shared_dir(spark)
    assert output_module.OutputFolder(spark).path.startswith(shared_dir)


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_settings_are_loaded_and_validated(tmp_path):
    assert (
        RunSettings.from_file(Path(__file__).parents[1] / "settings.example.toml")
        == RunSettings()
    )
    (tmp_path / "typo.toml").write_text("treshold = 1")
    with pytest.raises(ValueError, match="treshold"):
        RunSettings.from_file(tmp_path / "typo.toml")
    with pytest.raises(ValueError, match="betweenness"):
        RunSettings(node_features=("degree", "betweenness"))


def test_cli_runs_job_and_writes_result(spark, tiny_data_dir, output):
    cli.main(
        [
            "visualization_export",
            tiny_data_dir,
            "--output",
            output.path,
            "--set",
            "max_nodes=7",
        ]
    )
    assert (
        output.read("visualization_export/result").filter("kind = 'vertex'").count()
        == 7
    )
    assert output.read_graph("visualization_export/export").vertices.count() == 7
    with pytest.raises(SystemExit):
        cli.main(["node_degrees", tiny_data_dir, "--set", "colour=red"])
