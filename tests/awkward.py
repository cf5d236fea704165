"""Small edge-case tables, skewed so that one key accounts for a third of the rows.

All data, including the malformed records, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.making import make_request_body, make_line, make_message, request
from tillroll.sources.schemas import (
    CANDIDATE_FEATURES,
    CUSTOMER_FEATURES_SCHEMA,
    DOUBLE,
    MODEL_FEATURES,
)

SKEWED_CUSTOMER_ID = 7
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "\\N",
    '"',
    '""',
    'a "quoted", word',
    "back\\slash\\",
    'slash\\"quote',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\n",
    "#hash",
    "tab\tbed",
    "crème \U0001f381",
    "\ufeffmarked",
    "long " * 3000,
)


def _make_random_lines(
    rng: random.Random, n_lines: int, start: datetime, n_days: int
) -> list[dict]:
    def make_random_line() -> dict:
        customer_id = (
            SKEWED_CUSTOMER_ID if rng.random() < 1 / 3 else rng.randrange(10, 70)
        )
        return make_line(
            invoice=f"{customer_id}{rng.randrange(customer_id % 9 + 1)}",
            stock_code=rng.choice(["A1", "a1", "A1 ", "B2", "C3", None]),
            description=rng.choice(["blue mug", "BLUE MUG", "tea towel", None]),
            quantity=rng.choice([1, 1, 2, 3, 6, 12, 24, 150, 400]),
            invoice_date=start + timedelta(minutes=rng.randrange(n_days * 1440)),
            price=rng.choice([0.1, 0.42, 1.25, 2.95, 4.15, 12.75]),
            customer_id=customer_id,
            country=rng.choice(["United Kingdom"] * 8 + ["France", "Norway"]),
        )

    return [make_random_line() for _ in range(n_lines)]


def _make_edge_case_lines() -> list[dict]:
    return [
        make_line(customer_id=None),
        make_line(customer_id=0),
        make_line(customer_id=-3),
        *(make_line(invoice=text) for text in ("C1", "c1", " C1", "A1", "", None)),
        *(make_line(quantity=quantity) for quantity in (0, -4, 10**12)),
        *(make_line(price=price) for price in (None, math.nan, 0.0, -0.0, -2.5, 0.001)),
        *(
            make_line(country=text)
            for text in ("UK", "United Kingdom ", "united kingdom", "")
        ),
        *(
            make_line(customer_id=2, invoice=text, description=text)
            for text in EDGE_CASE_STRINGS
        ),
        make_line(invoice="C2", quantity=-900, price=3.0),
        make_line(invoice="C3", quantity=-1, price=math.nan),
        make_line(invoice="C4", quantity=-1, customer_id=999),
        make_line(customer_id=3, invoice=None, stock_code=None, description=None),
        make_line(customer_id=4, invoice_date=datetime(2010, 9, 5), price=0.1),
        make_line(customer_id=4, invoice_date=datetime(2010, 9, 6), price=0.2),
        make_line(customer_id=4, invoice_date=datetime(2010, 3, 14, 2, 30), price=0.3),
        *(make_line(customer_id=5, price=price) for price in (166.7, 166.6, 166.7)),
        make_line(customer_id=6, invoice_date=datetime(2008, 1, 1)),
        make_line(
            customer_id=6, invoice_date=datetime(2010, 10, 31, 23, 59, 59, 999999)
        ),
        make_line(customer_id=8, invoice_date=datetime(2010, 11, 1)),
    ]


def _make_feed_messages(rng: random.Random) -> list[dict]:
    lines = (
        _make_random_lines(rng, 400, datetime(2011, 11, 1), 20)
        + _make_edge_case_lines()
    )
    delays = [timedelta(seconds=5), timedelta(days=3), timedelta(days=-1)]
    messages = [
        make_message(
            message_id, **line, arrived_at=line["invoice_date"] + rng.choice(delays)
        )
        for message_id, line in enumerate(lines)
    ]
    messages += rng.sample(messages, 30) + messages[:1] * 200
    return rng.sample(messages, len(messages))


def make_customers(n_customers: int, seed: int = 1) -> list[dict]:
    """Generate valid customers whose total spend is transaction count times average amount."""
    rng = random.Random(seed)

    def sample_feature(name: str) -> float:
        return (
            rng.random()
            if CUSTOMER_FEATURES_SCHEMA[name].dataType == DOUBLE
            else rng.randint(1, 5)
        )

    def make_customer(customer_id: int) -> dict:
        n_lines = math.ceil(rng.lognormvariate(3, 1))
        avg_amount = rng.uniform(15, 25)
        return {name: sample_feature(name) for name in CANDIDATE_FEATURES} | {
            "customer_id": customer_id,
            "total_spend": n_lines * avg_amount,
            "num_transactions": n_lines,
            "avg_transaction_amount": avg_amount,
            "max_price": 0.1,
        }

    return [make_customer(customer_id) for customer_id in range(n_customers)]


def _make_customer_exports() -> list[dict]:
    overrides = [
        *(
            {"total_spend": spend}
            for spend in (None, math.nan, math.inf, 0.0, -0.5, -1.0, -20.0)
        ),
        *(
            {"high_value_ratio": ratio}
            for ratio in (None, math.nan, -math.inf, 0.0, 1.0, 1.5)
        ),
        *({"weekend_ratio": ratio} for ratio in (None, math.nan, math.inf, -0.1)),
        *({"days_since_last_purchase": days} for days in (None, -2)),
        {"m_score": None},
        dict.fromkeys(["total_spend", *CANDIDATE_FEATURES]),
    ]
    rows = make_customers(260)
    return [row | override for row, override in zip(rows, overrides)] + rows[
        len(overrides) :
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    ones = [1] * 15
    bodies = [
        make_request_body(row[name] for name in MODEL_FEATURES)
        for row in make_customers(120, seed=2)
    ] + [
        None,
        "",
        "null",
        "1,2,3",
        json.dumps([1, *ones]),
        make_request_body([1, *ones])[:-1],
        make_request_body([1, *ones]) + " and more",
        make_request_body([1, *ones]).replace("features", "Features"),
        '{"features": "none"}',
        make_request_body([]),
        make_request_body(ones),
        *(
            make_request_body([value, *ones])
            for value in (None, True, "1", [1], {}, 30, 1e-7, -0.0, 1e22)
        ),
        json.dumps({"options": {"features": []}, "features": [2.5, *ones]}, indent=2),
    ]
    start = datetime(2011, 12, 1)
    requests = [
        request(
            request_id,
            body,
            received_at=start + timedelta(minutes=30 * rng.randrange(150)),
        )
        for request_id, body in enumerate(bodies)
    ]
    media_types = (
        None,
        "text/csv",
        "Application/JSON",
        "application/json; charset=utf-8",
    )
    requests += [
        request(-i, bodies[0], content_type=media_type, accept_type=media_type)
        for i, media_type in enumerate(media_types, 1)
    ]
    requests.append(request(-9, bodies[1], received_at=datetime(2011, 3, 13, 2, 30)))
    requests += rng.sample(requests, 20) + requests[:1] * 80
    return rng.sample(requests, len(requests))


def _make_outcomes(rng: random.Random) -> list[dict]:
    outcomes = [(rng.randrange(-9, 160), rng.uniform(50, 3000)) for _ in range(150)]
    outcomes += [(0, rng.uniform(50, 3000)) for _ in range(80)] + [
        (None, 10.0),
        (-9, 75.0),
    ]
    outcomes += enumerate([None, math.nan, math.inf, -math.inf, 0.0, -5.0])
    common_fields = {"reported_at": datetime(2012, 1, 1)}
    rows = [
        {
            "outcome_id": outcome_id,
            "request_id": request_id,
            "actual_spend": spend,
            **common_fields,
        }
        for outcome_id, (request_id, spend) in enumerate(outcomes)
    ]
    return rng.sample(rows, len(rows))


def _make_holdout_scores(rng: random.Random) -> list[dict]:
    spends = [rng.lognormvariate(6.5, 1.2) for _ in range(60)] + [500.0, 2000.0, 5000.0]
    accurate_scores = [
        (spend, math.log1p(spend) + rng.gauss(0, 0.05)) for spend in spends
    ]
    scores_by_model = {
        (1, 1): [(spend, prediction + 0.4) for spend, prediction in accurate_scores],
        (1, 2): accurate_scores + accurate_scores[:5],
        (1, 3): accurate_scores + accurate_scores[:5],
        (2, 1): [(100.0, 4.5)],
        (3, 1): [(0.1, 0.2)] * 7,
        (4, 2): [(10.0, 9.0), (9000.0, 1.0), (30.0, -3.0)],
        (5, 1): [
            (None, 1.0),
            (math.nan, 1.0),
            (-1.0, 1.0),
            (5.0, None),
            (5.0, math.nan),
        ],
        (6, 1): [(0.0, 0.5), (0.0, 0.7)],
    }
    columns = ("run_id", "candidate", "customer_id", "actual_spend", "predicted_log")
    return [
        dict(zip(columns, (*model_key, customer_id, *pair)))
        for model_key, pairs in scores_by_model.items()
        for customer_id, pair in enumerate(pairs)
    ]


def _make_model_runs() -> list[dict]:
    valid_metrics = {
        "model_name": "forêt",
        "mae": 300,
        "rmse": 2e3,
        "r2": 0.9,
        "mape": 9.5,
    }
    valid_metrics |= {"n_features": 16, "n_customers": 5000, "log_transform": True}
    valid_metrics |= {"features_used": list(MODEL_FEATURES)}
    overrides = [
        {},
        {"mae": 600, "rmse": 4000.0, "r2": 0.75, "mape": 15},
        {"model_name": "nightly CI/CD", "mae": 4999.99, "r2": -0.5, "mape": 99},
        {"model_name": "nightly ci/cd", "mae": 4999.99},
        {"model_name": ["CI/CD"], "mae": "300", "rmse": None, "r2": True, "mape": [1]},
        {
            "n_features": 16.0,
            "n_customers": "5",
            "log_transform": "true",
            "features_used": [],
        },
        {"n_features": 10**30, "log_transform": 1, "features_used": [1] * 10},
        {"features_used": ["a", None], "MAE": 1},
        {"features_used": "a,b", "log_transform": False},
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        json.dumps(valid_metrics)[:-3],
        "{} {}",
    ]
    metrics = [
        json.dumps(valid_metrics | override) for override in overrides
    ] + invalid_payloads

    stats = {"mean": 1.5, "std": 1, "min": -2e-3, "max": 4, "median": 1}
    incomplete_profile = {
        "a": stats | {"std": "1"},
        "a ": {"Mean": 1},
        "b.c": stats,
        "d": 3,
        "e": None,
    }
    feature_lists = [
        '["a", "b.c", "a"]',
        '["a"]',
        "[]",
        '["a", 1]',
        '["a", null]',
        '{"a": 1}',
        None,
    ]
    profiles = [
        json.dumps({"a": stats}),
        json.dumps(incomplete_profile),
        "{}",
        '{"a": {"mean"',
        None,
        "[]",
    ]
    return [
        {
            "run_id": run_id,
            "metrics_json": metrics[run_id % len(metrics)],
            "feature_list_json": feature_lists[run_id % len(feature_lists)],
            "profile_json": profiles[run_id % len(profiles)],
        }
        for run_id in range(len(feature_lists) * len(profiles))
    ]


def _make_csv_records() -> list[dict]:
    valid_record = "500001,A1,blue mug,2,2010-06-01 12:00:00,1.25,17.0,United Kingdom"
    records = [
        valid_record,
        valid_record,
        "",
        "invoice,stock_code,description,quantity,invoice_date,price,customer_id,country",
        ",".join(f'"{field}"' for field in valid_record.split(",")),
        ',"",NA,-2,2010-03-14 02:30:00,,,null',
        valid_record + ",",
        valid_record.replace("blue mug", '"mug, ""blue"" \\"'),
        valid_record.replace("blue mug", '"blue mug'),
        valid_record.replace("blue mug", '7" mug'),
        valid_record.replace("06-01", "02-30"),
        valid_record.replace("1.25", "£1.25"),
        valid_record.replace(",2,", f",{2**63},"),
    ]
    return [
        {"record_id": record_id, "file_name": "branch.csv", "record_text": text}
        for record_id, text in enumerate(records)
    ]


def make_input_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table except the deployed model's tables."""
    rng = random.Random(5)
    overlap = _make_random_lines(rng, 30, datetime(2010, 11, 1), 7)
    missing_price_lines = [
        make_line(invoice_date=datetime(2010, 11, 2), price=price)
        for price in (None, math.nan)
    ]
    year1_lines = (
        _make_random_lines(rng, 600, datetime(2009, 11, 1), 365)
        + _make_edge_case_lines()
    )
    year2_lines = _make_random_lines(rng, 700, datetime(2010, 11, 1), 365)
    return {
        "invoice_lines_y1": year1_lines
        + overlap
        + overlap[:5]
        + missing_price_lines[:1],
        "invoice_lines_y2": year2_lines
        + overlap
        + overlap[3:8]
        + missing_price_lines[1:],
        "invoice_feed": _make_feed_messages(rng),
        "invoice_csv": _make_csv_records(),
        "customer_exports": _make_customer_exports(),
        "score_requests": _make_requests(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "model_runs": _make_model_runs(),
        "request_outcomes": _make_outcomes(rng),
    }


def model() -> dict[str, list[dict]]:
    """Build the deployed model tables: three trees (one leaf-only) and inputs in reverse order."""
    stats = {"center": 10.0, "spread": 20.0, "seen_min": 1.0, "seen_max": 30.0}
    inputs = [
        {"feature": name, "slot": slot, **stats}
        for slot, name in enumerate(MODEL_FEATURES)
    ]
    columns = (
        "left_child",
        "right_child",
        "split_slot",
        "threshold",
        "node_value",
        "node_rows",
    )
    leaf = (-1, -1, 99, 0.0)
    trees = [
        [(*leaf, 6.0, 10)],
        [(2, 1, 0, 1.0, 6.0, 10), (*leaf, 10.5, 4), (*leaf, 5.0, 6)],
        [
            (1, 2, 0, 0.0, 6.0, 10),
            (*leaf, 4.0, 3),
            (3, 4, 2, 0.5, 7.0, 7),
            (*leaf, 8.0, 5),
            (*leaf, 9.5, 2),
        ],
    ]
    forest = [
        {"tree_id": tree_id, "impurity": [node[-1] / 10 for node in nodes]}
        | dict(zip(columns, map(list, zip(*nodes))))
        for tree_id, nodes in enumerate(trees)
    ]
    return {"model_inputs": inputs[::-1], "forest_trees": forest}
