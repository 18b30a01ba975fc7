import datetime
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from editlake.session import build_session

TABLES = ("feed_pages", "raw_changes", "human_edits", "bot_edits", "archive_lines", "dead_letters",
          "history_edits")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="editlake-test-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    """The small tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="editlake-run-")


def normalise(df: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples: UTC-naive times, lists as tuples, floats rounded."""
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None)
    rows = []
    for rec in out.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
                row.append(None)
            elif isinstance(v, (bool, np.bool_)):
                row.append(bool(v))
            elif isinstance(v, (int, float, np.integer, np.floating)):
                row.append(round(float(v), 6) + 0.0)
            elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
                row.append(pd.Timestamp(v))
            elif isinstance(v, pd.Timestamp):
                row.append(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
            elif isinstance(v, np.ndarray):
                row.append(tuple(v.tolist()))
            elif isinstance(v, (list, tuple)):
                row.append(tuple(v))
            elif hasattr(v, "item"):
                row.append(v.item())
            else:
                row.append(v)
        rows.append(tuple(row))
    return sorted(rows, key=repr)


def rows_of(df) -> list[tuple]:
    return normalise(df.toPandas())
