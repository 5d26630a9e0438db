import os
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgauge.llm import workspace
from feedgauge.session import defaults
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Path to the smallest sample tables, with 200 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge cases: nulls, empty and very long texts, duplicate ids and rows, and clashing columns."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Shuffle bytes written per intermediate table, with the minimum pass size set to 1 MB."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    sizes, original_write = [], workspace._written

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    def write_and_measure(df, path):
        files_before = list_shuffle_files()
        table = original_write(df, path)
        sizes.append(0)
        for file in list_shuffle_files() - files_before:
            with suppress(FileNotFoundError):
                sizes[-1] += file.stat().st_size
        return table

    monkeypatch.setattr(workspace, "_written", write_and_measure)
    monkeypatch.setattr(workspace, "MIN_PASS_BYTES", 1 << 20, raising=False)
    with defaults(spark, dict.fromkeys(workspace.DROP_SHUFFLE_FILES, "false")):
        yield sizes
