"""Fault injection that simulates a node failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stop_while_writing(table: str, finished: bool = False) -> Iterator[None]:
    """Fail the first Parquet write to a path containing ``table`` and assert the block raises.

    The data files remain on disk. The ``_SUCCESS`` marker is kept only if ``finished`` is true.
    """
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if table in path:
            if not finished:
                Path(path, "_SUCCESS").unlink(missing_ok=True)
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
