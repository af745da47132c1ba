"""Row-level pandas and NumPy reference implementations of preprocessing and model fitting, to verify the jobs."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd

NUMERIC = ["year", "mileage"]
CATEGORICAL = ["fuel_type", "transmission"]


def hashed(salt: str, key: int) -> int:
    return int(hashlib.md5(f"{salt}{key}".encode()).hexdigest()[:8], 16)


def filled(source: str) -> pd.DataFrame:
    listings = pd.read_parquet(f"{source}/listings.parquet").set_index(
        "listing_id", drop=False
    )
    for name in NUMERIC:
        listings[name] = (
            listings[name]
            .fillna(np.trunc(np.nan_to_num(listings[name].mean())))
            .astype("int64")
        )
    listings["training"] = [hashed("12345:", key) % 100 < 75 for key in listings.index]
    listings["fold"] = [hashed("fold:", key) % 5 for key in listings.index]
    return listings


def load_encodable_listings(source: str) -> pd.DataFrame:
    listings = filled(source)
    return listings[(listings[CATEGORICAL].fillna("") != "").all(axis=1)]


def modelled(source: str) -> pd.DataFrame:
    return load_encodable_listings(source).dropna(subset="price")


def build_design_matrix(
    listings: pd.DataFrame, numeric=NUMERIC, categorical=CATEGORICAL
) -> pd.DataFrame:
    """Return the numeric columns and one-hot encoded categoricals, dropping each column's least frequent level."""
    features = {name: listings[name] for name in numeric}
    for name in categorical:
        values = listings[name].astype(str)
        counts = Counter(values)
        for level in sorted(counts, key=lambda level: (-counts[level], level))[:-1]:
            features[f"{name}={level}"] = values == level
    return pd.DataFrame(features).astype(float)


def predict_least_squares(
    features: pd.DataFrame, price: pd.Series, train_mask: pd.Series
) -> pd.Series:
    """Fit least squares on the rows selected by ``train_mask`` and return predictions for all rows."""
    centred = np.column_stack([np.ones(len(features)), features - features.mean()])
    return pd.Series(
        centred @ np.linalg.lstsq(centred[train_mask], price[train_mask])[0],
        features.index,
    )


def rmse(prediction, price) -> float:
    return float(np.sqrt(np.mean((prediction - price) ** 2)))


def holdout_rmse(listings: pd.DataFrame, features: pd.DataFrame) -> float:
    test_mask = ~listings.training
    return rmse(
        predict_least_squares(features, listings.price, listings.training)[test_mask],
        listings.price[test_mask],
    )


def five_fold_rmse(listings: pd.DataFrame, features: pd.DataFrame) -> float:
    errors = []
    for fold in range(5):
        val_mask = listings.training & (listings.fold == fold)
        errors.append(
            rmse(
                predict_least_squares(
                    features, listings.price, listings.training & ~val_mask
                )[val_mask],
                listings.price[val_mask],
            )
        )
    return float(np.mean(errors))


def components(features: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the variances and sign-normalised loadings of the top ``k`` principal components using SVD."""
    _, singular_values, vt = np.linalg.svd(
        features - features.mean(), full_matrices=False
    )
    loadings = vt[:k].T
    signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), range(loadings.shape[1])])
    return singular_values[:k] ** 2 / (len(features) - 1), loadings * signs
