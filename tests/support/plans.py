"""The physical plans of the writes that a job makes on its way."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partialmethod
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_executed_plan(frame: DataFrame) -> str:
    return frame.select("*")._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """The plan of each Parquet write in the block, under the settings that hold at that moment."""
    plans = []

    def note_and_write(
        writer: DataFrameWriter, write: Callable, *arguments, **options
    ) -> None:
        plans.append(get_executed_plan(writer._df))
        write(writer, *arguments, **options)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                name,
                partialmethod(note_and_write, getattr(DataFrameWriter, name)),
            )
        yield plans


def find_broadcast_columns(*plans: str) -> set[str]:
    """The columns that are read from files below any broadcast."""
    lines = "\n".join(plans).splitlines()
    columns = set()
    for place, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = "\n".join(
                takewhile(
                    lambda other, top=line: _depth(other) > _depth(top),
                    lines[place + 1 :],
                )
            )
            columns.update(
                re.findall(
                    r"(\w+)#",
                    " ".join(re.findall(r"FileScan parquet \S*\[(.*?)\]", below)),
                )
            )
    return columns


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))
