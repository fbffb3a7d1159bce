"""Generate small test tables with edge-case values throughout and one hot key per large table.

All data is synthetic, including the garbled text.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
INF = float("inf")
GRADES = ["low", "mid", "high"]
CHANNELS = ["web", "app", "phone", "store", "agent"]
WORDS = [
    "Alpha",
    "beta",
    "gamma9",
    "Ünï",
    "ЖУК",
    "东区",
    "x_y",
    "d'été",
    "🙂",
    "\U00020000",
    "ｚ",
]
# The time series span the start of daylight saving time in Central Europe.
START_TIME = datetime(2025, 3, 29)


def write_tables(folder: Path) -> Path:
    rng = Random(7)
    test_cases = _cases(rng, 400, 9_000_000_000, ["new-site"])
    points = _make_series_points(rng)
    tables = {
        "train_rows": _cases(rng, 1700, 2**60, []) + _make_small_strata(rng),
        "test_rows": [
            {name: row[name] for name in row if name != "x6"} for row in test_cases
        ],
        "score_rows": _make_requests(rng, test_cases),
        "prediction_log": _make_prediction_log(rng),
        "series_points": points,
        "saved_forecasters": _make_forecasters(
            rng, {point["series_id"] for point in points}
        ),
        "basket_lines": _make_basket_lines(rng),
        "field_specs": _make_field_specs(),
        "saved_models": _make_saved_models(),
        "model_weights": _make_model_weights(rng),
        "cluster_centers": _make_cluster_centers(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return folder


def _maybe_corrupt(rng: Random, value, replacements, probability: float = 0.06):
    return rng.choice(replacements) if rng.random() < probability else value


def _number(rng: Random, value: float):
    return _maybe_corrupt(rng, value, [None, NAN, INF, -INF])


def _cases(
    rng: Random, count: int, first_id: int, extra_strata: list[str]
) -> list[dict]:
    strata = ["hot"] * 5 + [
        "Hot",
        "hot ",
        "a/b:c",
        "东区",
        "${x}",
        "it's",
        None,
        "",
        *extra_strata,
    ]
    rows = []
    for i in range(count):
        x = [
            rng.gauss(mean, sd)
            for mean, sd in [(50, 10), (0, 1), (1e6, 40), (20, 8), (0, 1), (1, 1)]
        ]
        channel = rng.choice(CHANNELS)
        signal = (x[0] - 50) / 10 + x[1] * x[4] + (channel == "app") + rng.gauss(0, 0.5)
        grade = GRADES[(signal > 0) + (signal > 1.5)]
        words = rng.choices([*WORDS, grade], k=2500 if i == 5 else rng.randrange(9))
        rows.append(
            {
                "row_id": first_id + i * 7 + rng.randrange(7),
                "stratum": rng.choice(strata),
                "seen_at": _maybe_corrupt(
                    rng, START_TIME + timedelta(seconds=i * 301.000777), [None]
                ),
                **{f"x{k}": _number(rng, value) for k, value in enumerate(x, 1)},
                "visits": _maybe_corrupt(rng, rng.randrange(9), [None]),
                "flag": _maybe_corrupt(rng, rng.random() < 0.3, [None]),
                "channel": _maybe_corrupt(
                    rng, channel, [None, "", "Web", " app", "kiosk"]
                ),
                "sku": _maybe_corrupt(
                    rng, f"s{int(rng.paretovariate(0.6))}", [None, "", "_other_"]
                ),
                "ticket": _maybe_corrupt(rng, f"t{first_id + i}", [None, ""]),
                "feed": _maybe_corrupt(rng, "v2", [None, ""]),
                "note": _maybe_corrupt(
                    rng, rng.choice([" ", ",\t", "\n"]).join(words), [None, "  "]
                ),
                "amount": _number(rng, 300 + 40 * signal + 0.1 * (x[2] - 1e6)),
                "grade": _maybe_corrupt(rng, grade, [None, "", "Low", "mid "]),
            }
        )
    return rows


def _make_small_strata(rng: Random) -> list[dict]:
    """Build strata that are tiny, have a constant or duplicated column, or hold only duplicates."""
    rows = _cases(rng, 95, 2**61, [])
    for row in rows[:5]:
        row["stratum"] = f"tiny{row['row_id'] % 3}"
    for row in rows[5:35]:
        row.update(stratum="flat", x2=0.1)
    for row in rows[35:65]:
        row.update(stratum="twin", x2=row["x1"])
    for row in rows[65:]:
        row.update(stratum="copies", x1=1.1, x2=2.2, x3=1e6, amount=4.4, grade="mid")
    return rows


def _make_requests(rng: Random, cases: list[dict]) -> list[dict]:
    model_names = [
        None,
        "",
        "grade_default",
        "no_high",
        "empty",
        "Grade_default",
        "amount_default",
        "gone",
    ]
    copied_columns = [
        "stratum",
        "seen_at",
        "channel",
        "sku",
        "x1",
        "x2",
        "x3",
        "x4",
        "visits",
        "flag",
        "note",
    ]
    rows = [
        {
            "request_id": case["row_id"],
            "model_name": rng.choice(model_names),
            "x5": str(case["x5"]),
        }
        | {name: case[name] for name in copied_columns}
        for case in cases
    ]
    rows[0].update(
        x1=None, x2=NAN, x3=INF, x4=None, visits=None, flag=None, channel=None, sku=None
    )
    rows[1].update(x1=1e7, x2=-1e7)
    for row, stratum in zip(rows[2:], ["tiny0", "flat", "twin", "copies"]):
        row["stratum"] = stratum
    return rows + [rows[9]] * 200


def _make_prediction_log(rng: Random) -> list[dict]:
    score_transforms = {
        "hot": lambda p: p,
        "tenths": lambda p: round(p, 1),
        "narrow": lambda p: 0.5 + p * 1e-9,
        "Hot": lambda p: 40 * p - 20,
        "": lambda p: 0.0,
        None: lambda p: p,
    }
    rows = []
    for i in range(2400):
        scorer = rng.choice([*score_transforms, "hot", "hot"])
        grade = rng.choice(GRADES)
        amount = rng.gauss(300, 40)
        class_scores = {
            label: (rng.random() + (label == grade) / 2) / 1.5 for label in GRADES
        }
        rows.append(
            {
                "prediction_id": i,
                "scorer": scorer,
                "scored_at": _maybe_corrupt(
                    rng, START_TIME + timedelta(minutes=i * 2), [None]
                ),
                "grade": _maybe_corrupt(rng, grade, [None, "", "HIGH"]),
                **{
                    f"predicted_grade_{k}": _number(rng, score_transforms[scorer](p))
                    for k, p in class_scores.items()
                },
                "amount": _number(rng, amount),
                "predicted_amount": _number(
                    rng, 0.1 if scorer == "" else rng.gauss(amount, 9)
                ),
            }
        )
    rows[0].update(scorer="one label", grade="low")
    rows[1].update(scorer="no label", grade=None, amount=None)
    return rows + rows[:40]


def _make_series_points(rng: Random) -> list[dict]:
    """Build the time series points.

    Series 0 is the hot key and ends in a long run of overlay rows, series 1 is constant, and
    series 2 has no target values.
    """
    lengths = [
        (700, 300),
        (80, 3),
        (0, 5),
        (1, 2),
        (2, 0),
        (19, 1),
        *[(90, 4)] * 8,
        *[(30, 0)] * 4,
    ]
    rows = []
    for series, (num_observed, num_future) in enumerate(lengths):
        level = 100.0
        for step in range(num_observed + num_future):
            x = rng.choice([0.0, 0.1, 0.5])
            level = (
                50
                + level / 2
                + step / 10
                + 20 * x
                + 15 * (step % 7 == 0)
                + rng.gauss(0, 2)
            )
            hours = step - (
                _maybe_corrupt(rng, 0, [1, 3]) if series % 3 == 2 else step % 11 == 10
            )
            targets = (
                {"y1": 7.7, "y2": 3}
                if series == 1
                else {"y1": level, "y2": rng.randrange(50)}
            )
            rows.append(
                {
                    "point_id": 2**40 + step * 100 + series,
                    "series_id": 2**55 + series,
                    "ts": _maybe_corrupt(
                        rng, START_TIME + timedelta(hours=hours), [None], 0.02
                    ),
                    "y1": (
                        _number(rng, targets["y1"])
                        if step < num_observed
                        else rng.choice([None, NAN])
                    ),
                    "y2": (
                        _maybe_corrupt(rng, targets["y2"], [None])
                        if step < num_observed
                        else None
                    ),
                    "x": _number(rng, x),
                }
            )
    return rows


def _make_forecasters(rng: Random, series_ids: set[int]) -> list[dict]:
    return [
        {
            "series_id": series_id,
            "step_seconds": rng.choice([3600, 5400]),
            "trained_rows": 40,
            "trained_until": START_TIME + timedelta(hours=12),
            "intercept": rng.uniform(10, 50),
            "trend": rng.uniform(0, 0.2),
            "lag1": 1.3,
            "lag2": rng.uniform(-0.32, -0.3),
            "x_weight": rng.uniform(5, 30),
            "error_sd": rng.choice([2.5, 4.0, None, NAN]),
        }
        for series_id in sorted(series_ids)
        if series_id % 16 != 7
    ]


def _make_basket_lines(rng: Random) -> list[dict]:
    bundles = [
        ["tea", "Tea", "milk", "\U00020000", "ｚ"],
        ["jam", "bread"],
        ["tea"],
        [None],
        [""],
    ]
    baskets = [
        [item for item in rng.choice(bundles) * 2 if rng.random() < 0.6]
        for _ in range(300)
    ]
    baskets.append(["jam", *(f"rare {i}" for i in range(400))])
    return [
        {"basket_id": 2**62 + i, "item": item}
        for i, basket in enumerate(baskets)
        for item in basket
    ]


def _make_field_specs() -> list[dict]:
    def make_specs(names: str, model_type: str, values=None, role=None) -> list[tuple]:
        return [(name, model_type, values, role) for name in names.split()]

    channel_spec = make_specs("channel", "nominal", "web,app, phone ,store,agent,web")
    setups = {
        "main": make_specs("stratum", "nominal", role="stratum")
        + make_specs("seen_at", "date")
        + make_specs("x1 x2 x3 x4 x5 x6 visits flag", "numeric")
        + channel_spec
        + make_specs("sku ticket feed", "nominal", "")
        + make_specs("note", "string")
        + make_specs("grade", "nominal", "low, mid, high", "class"),
        "regression": make_specs("amount", "numeric", role="class")
        + make_specs("x1 x2 x5", "numeric")
        + channel_spec,
        "stale": make_specs("a b c X1 visits", "nominal")
        + make_specs("grade", "nominal", "yes,no"),
        "stratum_last": make_specs("x1 sku", "numeric")
        + make_specs("channel", "nominal")
        + make_specs("stratum", "nominal", role="stratum"),
        "routing": make_specs("x5 x6", "numeric") + make_specs("channel", "date"),
    }
    columns = ("field_name", "model_type", "nominal_values", "field_role")
    return [
        {"setup": setup, "field_no": 3 * i, **dict(zip(columns, spec))}
        for setup, specs in setups.items()
        for i, spec in enumerate(specs)
    ]


def _make_saved_models() -> list[dict]:
    kinds = dict.fromkeys(["grade_default", "no_high", "empty"], "classifier")
    kinds |= {
        "amount_default": "regressor",
        "segments": "clusterer",
        "segments_fine": "clusterer",
    }
    priors = {
        "prior_low": 0.5,
        "prior_mid": 0.3,
        "prior_high": 0.2,
        "prior_amount": 310.0,
    }
    ignored_fields = {"segments": " x3 , visits"}
    return [
        {
            "model_name": name,
            "kind": kind,
            "ignored_fields": ignored_fields.get(name),
            **priors,
        }
        for name, kind in kinds.items()
    ]


def _make_model_weights(rng: Random) -> list[dict]:
    terms = [
        (None, None, 0.0),
        ("x1", None, 50.0),
        ("x5", None, 0.5),
        ("x6", None, 1.0),
    ]
    terms += [
        ("flag", None, 0.3),
        ("tenure", None, 2.0),
        ("channel", "web", 0.0),
        ("sku", "s1", 0.0),
    ]
    outcomes = {
        "grade_default": GRADES,
        "no_high": GRADES[:2],
        "amount_default": ["amount"],
    }
    columns = ("field_name", "field_value", "center")
    return [
        {
            "model_name": name,
            "outcome": outcome,
            **dict(zip(columns, term)),
            "weight": rng.gauss(0, 1),
        }
        for name in outcomes
        for outcome in outcomes[name]
        for term in terms
    ]


def _make_cluster_centers(rng: Random) -> list[dict]:
    field_stats = {
        "x1": (50, 10),
        "x2": (0, 1),
        "x3": (1e6, 40),
        "x5": (0, 1),
        "visits": (4, 2),
    }
    return [
        {
            "model_name": name,
            "cluster_no": cluster,
            "field_name": field,
            "center": rng.gauss(mean, sd),
            "spread": sd * rng.uniform(0.5, 2),
            "cluster_share": 0.1 + cluster / 10,
        }
        for name, num_clusters in {"segments": 4, "segments_fine": 9}.items()
        for cluster in range(num_clusters)
        for field, (mean, sd) in field_stats.items()
    ]
