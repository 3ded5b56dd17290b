"""Dense, single-machine reference implementations used to validate the distributed models."""

from __future__ import annotations

import numpy as np
import pandas as pd

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def levels_of(row) -> set[str]:
    levels = {f"weekday={row.day_of_week}"} if row.day_of_week in WEEKDAYS else set()
    if pd.notna(row.ts):
        levels |= {
            f"year={row.ts.year}",
            f"month={row.ts.month}",
            f"hour={row.ts.hour}",
        }
    if pd.notna(row.district):
        levels.add(f"district={row.district}")
    if pd.notna(row.ts) and pd.notna(row.district):
        levels.add(f"district_year={row.district}|{row.ts.year}")
    return levels


def indicator_names(train_df: pd.DataFrame) -> list[str]:
    return sorted(set().union(*map(levels_of, train_df.itertuples())))


def indicators(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    names = indicator_names(train_df)
    return np.array(
        [
            [name in levels for name in names]
            for levels in map(levels_of, df.itertuples())
        ],
        float,
    )


def scaled_indicators(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    x_train = indicators(train_df, train_df)
    has_variance = x_train.std(axis=0) > 0
    centred = indicators(train_df, df) - x_train.mean(axis=0)
    return centred[:, has_variance] / x_train.std(axis=0, ddof=1)[has_variance]


def numbers(df: pd.DataFrame) -> pd.DataFrame:
    time_features = {
        part: getattr(df.ts.dt, part) for part in ("year", "hour", "month", "day")
    }
    return (
        df[["x", "y"]]
        .assign(**time_features)
        .replace([np.inf, -np.inf], np.nan)
        .astype(float)
    )


def scaled_numeric_features(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    x_train = numbers(train_df)
    return ((numbers(df) - x_train.mean()) / x_train.std()).fillna(0).to_numpy()


def drop_incomplete_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df[numbers(df).notna().all(axis=1)].reset_index(drop=True)


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def one_hot_targets(train_df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted classes and the one-hot encoded labels."""
    classes = np.array(sorted(set(train_df.category)))
    return classes, (train_df.category.to_numpy()[:, None] == classes).astype(float)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_one_vs_rest(
    x: np.ndarray, y: np.ndarray, loss_gradient, curvature_bound: float
) -> np.ndarray:
    """Minimise the summed margin loss plus an L2 penalty of ||w||^2 / 2 with Nesterov's method."""
    signs = 2 * y - 1
    lipschitz = curvature_bound * np.linalg.norm(x, 2) ** 2 + 1
    momentum = (np.sqrt(lipschitz) - 1) / (np.sqrt(lipschitz) + 1)
    weights = lookahead = np.zeros((x.shape[1], y.shape[1]))
    for _ in range(3000):
        new_weights = (
            lookahead
            - (x.T @ (signs * loss_gradient(signs * (x @ lookahead))) + lookahead)
            / lipschitz
        )
        weights, lookahead = new_weights, new_weights + momentum * (
            new_weights - weights
        )
    return weights


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    weights = fit_one_vs_rest(
        add_intercept(x), y, lambda margin: -1 / (1 + np.exp(margin)), 0.25
    )
    sigmoids = 1 / (1 + np.exp(-add_intercept(x_test) @ weights))
    return sigmoids / sigmoids.sum(axis=1, keepdims=True)


def discriminant_posteriors(
    train_df: pd.DataFrame, test_df: pd.DataFrame
) -> np.ndarray:
    z, (classes, y) = scaled_indicators(train_df, train_df), one_hot_targets(train_df)
    means = y.T @ z / y.sum(axis=0)[:, None]
    residuals = z - y @ means
    precision = np.linalg.pinv(residuals.T @ residuals / (len(z) - len(classes)), 1e-10)
    offsets = scaled_indicators(train_df, test_df)[:, None] - means
    return softmax(
        np.log(y.mean(axis=0)) - ((offsets @ precision) * offsets).sum(axis=2) / 2
    )


def categorical_scores(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features
) -> pd.DataFrame:
    scores = {}
    for category, class_df in train_df.groupby("category"):
        likelihoods = [
            test_df[f].map(class_df[f].value_counts() / len(class_df)).fillna(0.001)
            for f in features
        ]
        scores[category] = len(class_df) * np.prod(likelihoods, axis=0)
    return pd.DataFrame(scores)


def predict_from_scores(scores: pd.DataFrame) -> list[str]:
    return scores.ge(scores.max(axis=1) * (1 - 1e-9), axis=0).idxmax(axis=1).tolist()


def spatial_distances(train_df: pd.DataFrame, test_df: pd.DataFrame) -> np.ndarray:
    x_train = numbers(train_df)
    x_test = numbers(test_df)
    squared_distances = np.zeros((len(test_df), len(train_df)))
    for name in (name for name in ("x", "y", "hour") if x_train[name].nunique() > 1):
        diffs = x_test[name].to_numpy()[:, None] - x_train[name].to_numpy()
        squared_distances += (diffs / x_train[name].std()) ** 2
    return np.sqrt(squared_distances)


def weighted_votes(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.DataFrame:
    """Return each row's rank-weighted 7-NN votes per class. `train_df` must be sorted by id."""
    neighbours = np.argsort(
        spatial_distances(train_df, test_df), axis=1, kind="stable"
    )[:, :7]
    ranks = np.arange(1, neighbours.shape[1] + 1)
    weights = 2.5 - 1.5 * (ranks ** (5 / 3) - (ranks - 1) ** (5 / 3)) / 7 ** (2 / 3)
    classes, y = one_hot_targets(train_df)
    return pd.DataFrame(weights @ y[neighbours] / weights.sum(), columns=classes)


def uniform_votes(
    train_df: pd.DataFrame, test_df: pd.DataFrame, k: int
) -> pd.DataFrame:
    x_train, (classes, y) = scaled_indicators(train_df, train_df), one_hot_targets(
        train_df
    )
    votes = []
    for row in scaled_indicators(train_df, test_df):
        distances = ((x_train - row) ** 2).sum(axis=1)
        votes.append(
            y[distances <= np.sort(distances)[:k][-1] * (1 + 1e-9)].sum(axis=0)
        )
    return pd.DataFrame(votes, columns=classes)


def bandwidth(values: np.ndarray, factor: float) -> float:
    scaled_iqr = np.subtract(*np.percentile(values, [75, 25])) / 1.34 or np.inf
    return factor * min(values.std(ddof=1), scaled_iqr) * len(values) ** -0.2


def normal_kernels(
    eval_points: np.ndarray, centres: np.ndarray, sigma: float
) -> np.ndarray:
    return np.exp(-0.5 * ((eval_points[:, None] - centres) / sigma) ** 2) / (
        sigma * np.sqrt(2 * np.pi)
    )
