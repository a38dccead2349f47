import os

import pytest

from tests.support import odd_rows, site
from tests.support.rows import write_inputs
from wakeline.functions.markup import PageBatch
from wakeline.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with DST and a half-hour offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function mapping a scale factor, such as `sf0.01`, to its sample data directory."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def dirty_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample input tables with edge-case rows added."""
    return write_inputs(
        tmp_path_factory.mktemp("dirty"), sample_dir("sf0.01"), **odd_rows.TABLES
    )


@pytest.fixture
def failing_text(monkeypatch):
    """Raise on reading `site.FAULT`. The patched class is serialized with Spark tasks."""
    original_texts = PageBatch.texts
    fault_marker = site.FAULT

    def patched_texts(pages, nodes):
        texts = original_texts(pages, nodes)
        if fault_marker in texts.to_pylist():
            raise RuntimeError("injected")
        return texts

    monkeypatch.setattr(PageBatch, "texts", patched_texts)


@pytest.fixture
def little_memory(monkeypatch):
    """Simulate OOM for batches over 5 MiB. The patched class is serialized with Spark tasks."""
    original_init = PageBatch.__init__

    def patched_init(self, html, templates):
        if html.nbytes > 5 * 2**20:
            raise MemoryError(f"{html.nbytes} bytes at once")
        original_init(self, html, templates)

    monkeypatch.setattr(PageBatch, "__init__", patched_init)
