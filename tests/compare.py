"""Compare a Spark result with a reference result, row for row, with a float tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s)
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            elif len(sample) and isinstance(sample.iloc[0], (int, float, np.integer, np.floating)):
                out[c] = pd.to_numeric(s).astype("float64")
            else:
                out[c] = s.astype(object).where(s.notna(), None)
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9,
                atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual).sort_values(key).reset_index(drop=True)
    e = _normalise(expected).sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype == "float64" and y.dtype == "float64":
            ok = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = np.array([(p is None and q is None) or (p == q) or (pd.isna(p) and pd.isna(q))
                           for p, q in zip(x.tolist(), y.tolist())])
        if not ok.all():
            bad = np.flatnonzero(~ok)[:5]
            raise AssertionError(f"column {c} differs at {len(np.flatnonzero(~ok))} rows, e.g.\n"
                                 f"{a.iloc[bad].to_string()}\nexpected\n{e.iloc[bad].to_string()}")


def check_query(spark, duck, fn, data_dir: str, sql: str, key: list[str], **tol) -> None:
    actual = fn(spark, data_dir).toPandas()
    expected = duck.execute(sql).fetchdf()
    assert_same(actual, expected, key, **tol)
