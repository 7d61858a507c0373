"""Load inputs for brute-force reference checks from the tables using DuckDB."""

import pandas as pd

from tests.compare import run_sql
from tickloom.plans.shared_sql import RETURNS_CTE


def frame(cte_name: str, data_dir: str) -> pd.DataFrame:
    """Load the 'timed', 'quoted', 'closes' or 'returns' CTE as a pandas DataFrame."""
    return run_sql(f"WITH {RETURNS_CTE} SELECT * FROM {cte_name}", data_dir).to_pandas()


def load_return_matrix(data_dir: str) -> pd.DataFrame:
    """Load log returns as a minute-by-symbol matrix, with NaN for missing values."""
    return frame("returns", data_dir).pivot(
        index="minute_start", columns="symbol", values="log_return"
    )
