"""Elo rating of one competition's matches, run inside a pandas group.

The module is shipped to Python workers by value, so executors need no installed copy
of the package to run it.
"""

from __future__ import annotations

import sys

import pandas as pd

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCHEMA = "competition_code string, team string, rating double, matches bigint"


def ship_with_tasks() -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rate_competition(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential ratings over one competition's finished matches, in kick-off order
    (then match id): each team starts at 1500 and moves by K * (result - expected)."""
    pdf = pdf.sort_values(["utcDate", "id"], kind="mergesort")
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    for home, away, hs, as_ in zip(pdf["home_team"], pdf["away_team"], pdf["home_score"], pdf["away_score"]):
        rh = rating.setdefault(home, ELO_START)
        ra = rating.setdefault(away, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        s = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        rating[home] = rh + ELO_K * (s - expected)
        rating[away] = ra - ELO_K * (s - expected)
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    comp = pdf["competition_code"].iloc[0] if len(pdf) else None
    return pd.DataFrame(
        {
            "competition_code": [comp] * len(rating),
            "team": list(rating),
            "rating": list(rating.values()),
            "matches": [played[t] for t in rating],
        }
    )
