"""Reference implementations of data cleaning and feature engineering in pandas."""

import re

import numpy as np
import pandas as pd

from duskline.functions.vocabulary import FEATURE_SPELLINGS

COORDINATE_COLUMNS = ["location_latitude", "location_longitude"]
PROVENANCE_COLUMNS = ["record_id", "file_path", "source_file"]


def clean(incidents: pd.DataFrame) -> tuple[pd.DataFrame, list[str]]:
    """Return the cleaned DataFrame with missing-value indicators appended, and its categorical column names."""
    df = incidents.copy()
    synonyms = {
        spelling: race
        for race, spellings in FEATURE_SPELLINGS.items()
        for spelling in spellings
    }
    raw_race = df["subject_race"].where(
        df["subject_race"].notna(), df.get("subject_ract")
    )
    df["subject_race"] = (
        raw_race.str.upper().str.strip().replace(synonyms | {"NAN": None})
    )
    for name, null_rate in df.isna().mean().items():
        max_null_rate = 0.8 if re.search("race|gender|age|ethnicity", name) else 0.25
        if null_rate > max_null_rate and name not in COORDINATE_COLUMNS:
            del df[name]
    numeric_columns = list(df.select_dtypes(float))
    categorical_columns = [
        name
        for name in df.select_dtypes(object)
        if name not in PROVENANCE_COLUMNS and df[name].nunique() < 500
    ]
    for name, null_rate in df.isna().mean().items():
        if 0.05 < null_rate <= 0.25:
            df[f"{name}_was_missing"] = df[name].isna().astype(int)

    def get_finite_values(name):
        return df[name][np.isfinite(df[name])]

    for name in (name for name in numeric_columns if name not in COORDINATE_COLUMNS):
        q1, q3 = get_finite_values(name).quantile([0.25, 0.75])
        if len(get_finite_values(name)) > 100 and q3 > q1:
            df = df[
                df[name].between(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
                | df[name].isna()
            ].copy()
    for name in numeric_columns:
        df[name] = df[name].clip(*get_finite_values(name).quantile([0.01, 0.99]))
        values = get_finite_values(name)
        is_symmetric = (
            len(values) >= 5 and values.nunique() > 1 and abs(values.skew()) < 0.5
        )
        df[name] = df[name].fillna(values.mean() if is_symmetric else values.median())
    for name in categorical_columns:
        df[name] = df[name].fillna(df[name].mode().min())
    return df, categorical_columns


def get_feature_statuses(features: pd.DataFrame) -> list[str]:
    candidates = [name for name in features if features[name].var(ddof=0) > 0.01]
    abs_corr = features[candidates].corr().abs()
    redundant = {
        name for i, name in enumerate(candidates) if (abs_corr[name][:i] > 0.95).any()
    }
    return [
        (
            "correlated"
            if name in redundant
            else "kept" if name in candidates else "low_variance"
        )
        for name in features
    ]
