"""Test lossless file format round trips and atomic table updates."""

import csv
import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import assert_same, make_df, rows
from wattsite.sources import formats, store
from wattsite.sources.store import TableSpec, TableStore, publish, published

NUMBERS = TableSpec("numbers", "n int, label string", "n DIV 10")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(12)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "null",
        "\\N",
        "é",
        "\U0001f50b",
        " ",
        "a",
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(600)),
    ]
    data = [
        (text, n, datetime(2025, 3, 9, 2, 30, 0, n), rng.choice(texts))
        for n, text in enumerate(texts)
    ]
    df = make_df(spark, data, "first string, n int, ts timestamp_ntz, last string")
    formats.write_csv(df, f"{tmp_path}/rows")
    assert_same(formats.read_csv(spark, f"{tmp_path}/rows", df.schema), data)


@pytest.mark.parametrize("cells_per_file", [10, 1000])
def test_matrix_csv_is_square_and_preserves_names(
    spark, tmp_path, monkeypatch, cells_per_file
):
    monkeypatch.setattr(formats, "_MATRIX_CELLS_PER_FILE", cells_per_file)
    names = ["", "A", "A ", 'B,"x".y', "a"]
    path = f"{tmp_path}/matrix"
    pairs = [(name, name, 1.0 if name else None) for name in names] + [
        ("A", "a", -0.25),
        ("A", "unlisted", 0.5),
    ]
    correlations = make_df(spark, pairs, "point_a string, point_b string, rho double")
    formats.write_corr_matrix(
        correlations, make_df(spark, zip(names[::-1]), "settlement_point string"), path
    )

    files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in sorted(Path(path).glob("*.csv"))
    ]
    assert len(files) == (3 if cells_per_file == 10 else 1)
    assert all(lines[0] == ["settlement_point", *names] for lines in files)
    data_rows = [line for lines in files for line in lines[1:]]
    assert [line[0] for line in data_rows] == names
    assert data_rows[1] == ["A", "", "1.0", "", "", "-0.25"]
    cells = [
        (line[0], name, float(cell) if cell else None)
        for line in data_rows
        for name, cell in zip(names, line[1:])
    ]
    assert_same(formats.read_corr_matrix(spark, path), cells)


def test_reads_wide_matrix_without_a_column_per_point(spark, tmp_path):
    names = [f"point {n}" for n in range(30_000)] + ['two\nlines, "quoted"']
    header = ",".join('"' + name.replace('"', '""') + '"' for name in names)
    (tmp_path / "band.csv").write_text(
        f'settlement_point,{header}\n"a\nb"{"," * len(names)}0.5\n'
    )
    cells = rows(formats.read_corr_matrix(spark, str(tmp_path)))
    assert cells == [
        ("a\nb", name, 0.5 if name == names[-1] else None) for name in names
    ]


def test_publish_replaces_outputs_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        published(spark, str(tmp_path))
    with publish(spark, str(tmp_path)) as first_path:
        pass
    with pytest.raises(InterruptedError), publish(spark, str(tmp_path)):
        raise InterruptedError
    assert published(spark, str(tmp_path)) == first_path
    with publish(spark, str(tmp_path)) as second_path:
        pass
    assert published(spark, str(tmp_path)) == second_path != first_path


def test_interrupted_transaction_rolls_back(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    with table_store.transaction():
        table_store.append(
            NUMBERS,
            make_df(spark, [(1, "old"), (2, "old"), (11, "old")], NUMBERS.schema),
        )
        table_store.notes["load"] = "first"
    unchanged_files = table_store.read(NUMBERS, ["1"]).inputFiles()
    updates_df = make_df(spark, [(1, "old"), (2, "new"), (3, "new")], NUMBERS.schema)
    with pytest.raises(InterruptedError), table_store.transaction():
        table_store.replace(NUMBERS, updates_df)
        table_store.notes["load"] = "second"
        raise InterruptedError
    for reader in (table_store, TableStore(spark, str(tmp_path))):
        assert reader.notes["load"] == "first"
        assert_same(reader.read(NUMBERS), [(1, "old"), (2, "old"), (11, "old")])

    with table_store.transaction():
        table_store.replace(NUMBERS, updates_df)
    assert_same(
        table_store.read(NUMBERS), [(1, "old"), (2, "new"), (3, "new"), (11, "old")]
    )
    assert table_store.read(NUMBERS, ["1"]).inputFiles() == unchanged_files
    (superseded_path,) = table_store.superseded(NUMBERS)
    assert not any(
        superseded_path in file for file in table_store.read(NUMBERS).inputFiles()
    )


def test_commits_between_snapshots_store_only_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_COMMITS_PER_SNAPSHOT", 3)
    for version in range(8):
        log = store.CommitLog(spark, str(tmp_path))
        assert log.entries == {
            str(prior_version): prior_version for prior_version in range(version)
        }
        log.commit({str(version): version})
    commits = [
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("_commits/*.json"))
    ]
    assert [len(entries) for entries in commits] == [1, 1, 1, 4, 1, 1, 7, 1]


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.transaction():
        pass
    with pytest.raises(FileExistsError), second_writer.transaction():
        pass


def test_appended_files_are_compacted_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_APPENDS_PER_MERGE", 2)
    table_store = TableStore(spark, str(tmp_path))
    for n in range(5):
        with table_store.transaction():
            assert rows(
                table_store.append(NUMBERS, make_df(spark, [(n, None)], NUMBERS.schema))
            ) == [(n, None)]
    assert_same(table_store.read(NUMBERS), [(n, None) for n in range(5)])
    assert_same(
        table_store.read(NUMBERS)
        .groupBy("_metadata.file_path")
        .count()
        .select("count"),
        [(2,), (2,), (1,)],
    )
