"""Small tables of edge cases: nulls, NaN, duplicates, ties, hot keys and malformed text.

Everything here is synthetic test data, including the deliberately corrupted CSV, JSON and metric pages.
"""

import hashlib
import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from stayscore.schema import (
    FEATURES,
    FIELDS,
    RAW_FEATURES,
    RAW_FIELDS,
    REQUIRED_COLUMNS,
)

# Shortly before the hour skipped by the daylight saving transition in some time zones.
START = datetime(2025, 3, 9, 1, 30)
HEADER = ",".join(REQUIRED_COLUMNS)
GOOD_LINE = "0,30,0,0,12,49.9,1,1,0,1,0,0,1,0"
GOOD_BODY = dict(
    zip(RAW_FEATURES, (0, 28, 0, 0, 6, 39.9, 0, 2, 1, 2, 0, 0, 3), strict=True)
)
ENDPOINTS = [
    "/predict",
    "/predict",
    "/predict",
    "/health",
    "/Predict",
    "/health ",
    '/é,le="2"}\\n\n',
    "",
]


def at(seconds):
    return START + timedelta(seconds=seconds)


def random_customer(rng):
    values = {
        field.name: rng.randint(field.low, min(field.high, 80)) for field in FIELDS
    }
    values["monthly_charges"] = rng.choice(
        [19.125, 79.99, round(rng.uniform(0.01, 499.99), 2)]
    )
    churn_probability = (
        0.8 if values["contract_type"] == 0 and values["tenure_months"] < 50 else 0.15
    )
    return values | {"churn": int(rng.random() < churn_probability)}


def maybe_edge_case(rng, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else value


def with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def subscribers():
    rng = Random(1)
    rows = [random_customer(rng) for _ in range(150)]
    rows += [rows[0]] * 60
    for field in FIELDS:
        rows += [
            random_customer(rng) | {field.name: value}
            for value in (None, field.low - 1, field.low, field.high)
        ]
        rows.append(random_customer(rng) | {field.name: field.high + 1})
    rows += [
        random_customer(rng) | {"monthly_charges": value}
        for value in (nan, inf, -inf, -0.0, 5e-324)
    ]
    rows += [dict.fromkeys(REQUIRED_COLUMNS), dict.fromkeys(REQUIRED_COLUMNS, -(2**31))]
    ids = [2**63 - 1, -(2**63), *range(-5, len(rows) - 7)]
    return [
        row | {"customer_id": customer_id}
        for customer_id, row in zip(ids, rows, strict=True)
    ]


def export_files():
    def with_age(text):
        return GOOD_LINE.replace(",30,", f",{text},")

    valid_ages = ["30.0", "+30", " 30 ", '"30"', '" 3e1"', "30.", "300e-1", '"3"0']
    invalid_ages = [
        "",
        "  ",
        '""',
        "30.5",
        "yes",
        "NaN",
        "inf",
        "30d",
        "0x1E",
        "４２",
        '"4,2"',
        "1e999",
        "1e30",
        "17",
    ]
    invalid_ages += ['"said ""no"""', ' "30"', "\t30", "3 0", ".", "-", '3"0']
    reversed_column_lines = [
        ",".join(reversed(line.split(","))) for line in (HEADER, GOOD_LINE)
    ]
    deliveries = [
        ("a", 0, "\n".join([HEADER, *map(with_age, valid_ages)])),
        ("a", 9, "\n".join([HEADER, *map(with_age, invalid_ages), GOOD_LINE])),
        (
            "b",
            5,
            "\N{BYTE ORDER MARK}\r\n" + "\r\n\r\n".join(reversed_column_lines) + "\r\n",
        ),
        ("b", 5, f"{HEADER}\n{GOOD_LINE}\n{GOOD_LINE}\n"),
        ("c", 1, f"{HEADER}\n{GOOD_LINE}"),
        ("c", 2, HEADER),
        (
            "d",
            0,
            "\n".join(
                [
                    HEADER,
                    GOOD_LINE + ",",
                    "0,30",
                    " ",
                    with_age('"30'),
                    with_age("x") + ",1,2",
                ]
            ),
        ),
        (
            "e",
            0,
            "\n".join([HEADER, *[with_age(18 + index % 80) for index in range(2_001)]]),
        ),
        ("f", 0, '"' + HEADER.replace(",", '","') + f'"\n{GOOD_LINE[:-1]}"0'),
        ("g", 1, None),
        ("g", 2, ""),
        ("h", 0, "\n\r\n"),
        ("i", 0, f"{HEADER},age,Zip,,é\n{GOOD_LINE}"),
        (
            "j",
            0,
            HEADER.replace("age", "Age").replace("churn", "churn ") + f"\n{GOOD_LINE}",
        ),
        ("k", 0, f"{HEADER}\n{GOOD_LINE}".replace(",", ";")),
        (
            "l",
            0,
            "\n".join(
                [
                    HEADER,
                    *[
                        GOOD_LINE.replace("49.9", text)
                        for text in ("0", "500", "499.999", "-0.0")
                    ],
                ]
            ),
        ),
    ]
    return [
        {
            "file_id": file_id,
            "path": path,
            "delivered_at": at(seconds),
            "content": content,
        }
        for file_id, (path, seconds, content) in enumerate(deliveries)
    ]


def scoring_requests():
    rng, valid = Random(2), json.dumps(GOOD_BODY)

    def add_fields(fields):
        return f"{valid[:-1]}, {fields}}}"

    values = [
        '"41"',
        '" 4.1e1 "',
        "true",
        "false",
        '"true"',
        "null",
        "[1]",
        '{"a": 1, "a": 2}',
        '""',
        '"NaN"',
        '"4d"',
    ]
    values += [
        "1.5",
        "2.0",
        "1e999",
        "1e300",
        "-0.0",
        "123456789012345678901234567890123456789012",
        '"\\u0031"',
        "NaN",
    ]
    values += ["-7", "01", "1.", ".5", "+1", "9" * 18, "9" * 400, "0." + "0" * 29 + "1"]
    bodies = [json.dumps(random_customer(rng)) for _ in range(30)]
    bodies += [
        valid.replace(f'"{name}": {GOOD_BODY[name]}', f'"{name}": {value}')
        for name in ("gender", "tenure_months")
        for value in values
    ]
    bodies += [
        valid.replace(" ", ""),
        add_fields(", ".join(f'"extra_{index}": {index}' for index in range(5_000))),
    ]
    bodies += [
        add_fields('"age": 70'),
        add_fields('"age": "old"'),
        '{"age": "old", ' + valid[1:],
        add_fields('"Age": null'),
    ]
    bodies += [
        add_fields('"x": {"age": "no", "y": [{}]}'),
        add_fields('"_seal": 1'),
        add_fields('"x": 01'),
        add_fields('"x": "\\q"'),
    ]
    bodies += [
        f" \n{valid}\t",
        valid.replace('"age"', '"\\u0061ge"'),
        valid.replace('"age"', '"AGE"'),
        "{}",
    ]
    bodies += [
        None,
        "",
        "null",
        "7",
        valid[:-1],
        valid + "x",
        valid + "]",
        f"{valid},{valid}",
        valid * 2,
        f"[{valid}]",
    ]
    bodies += [
        valid.replace('"', "'"),
        valid[:-1] + ",}",
        "\N{BYTE ORDER MARK}" + valid,
        add_fields('"x": "a\tb"'),
    ]
    rows = [
        {"scoring_id": index, "ts": at(index * 3_000), "body": body}
        for index, body in enumerate(bodies)
    ]
    return with_duplicates(rng, rows)


def serving_model():
    """Build a model of unbalanced trees with non-contiguous IDs; some split on one feature twice or not at all."""
    rng, nodes = Random(3), []
    thresholds = {
        field.name: [0.5, 1.0] if field.coded else [10.0, 28.0, 50.5]
        for field in RAW_FIELDS[1:]
    }
    thresholds |= {
        "senior_citizen": [0.5],
        "total_charges": [239.4, 3000.0],
        "ticket_rate": [2.0, 6.0],
    }

    def grow_tree(tree, node, depth, features):
        row = {
            "tree": tree,
            "node": node,
            "cover": rng.randint(1, 50),
            "leaf_value": rng.uniform(-1, 1),
        }
        if depth and rng.random() < 0.85:
            feature = rng.choice(features)
            left = 3 * node + 2
            right = 3 * node + 1
            row |= {
                "feature": feature,
                "threshold": rng.choice(thresholds[feature]),
                "leaf_value": None,
            }
            row |= {"left_node": left, "right_node": right}
            row["cover"] = grow_tree(tree, left, depth - 1, features) + grow_tree(
                tree, right, depth - 1, features
            )
        nodes.append(row)
        return row["cover"]

    for tree in rng.sample(range(100), 24):
        grow_tree(tree, 0, 3, rng.sample(sorted(thresholds), 3))
    means = {
        field.name: 0.4 * field.high if field.coded else 30.25 for field in RAW_FIELDS
    }
    return [
        {
            "model_version": "odd",
            "base_score": -0.3,
            "churn_rate": None,
            "feature_means": means,
            "nodes": nodes,
        }
    ]


def _random_request(rng, request_id):
    ts = at(
        rng.choice(
            [rng.randrange(0, 7_201, 15), rng.uniform(0, 7_200), rng.uniform(-2e5, 0)]
        )
    )
    return {
        "request_id": request_id,
        "ts": ts,
        "arrived_at": at(10_000),
        "instance_id": rng.choice([1, 1, 2, 3]),
    }


def http_requests():
    rng = Random(4)
    rows = [
        _random_request(rng, request_id)
        | {
            "method": rng.choice(["POST", "POST", "GET", 'P"OST']),
            "endpoint": rng.choice(ENDPOINTS),
            "status": rng.choice([200, 200, 400, 422, 500, None]),
            "duration_s": maybe_edge_case(
                rng, rng.choice([0.005, 0.1, 3.0, rng.random()]), None, nan, inf, -1.0
            ),
        }
        for request_id in range(600)
    ]
    untimed = {
        "instance_id": 9,
        "endpoint": "/untimed",
        "status": None,
        "duration_s": nan,
    }
    rows += [
        rows[0] | untimed | {"request_id": -seconds, "ts": at(seconds)}
        for seconds in (3_600, 7_200)
    ]
    return with_duplicates(rng, rows)


def prediction_log():
    rng, rows = Random(5), []
    for request_id in range(200, 700, 2):
        inputs = {
            name: value
            for name, value in random_customer(rng).items()
            if name != "churn"
        }
        inputs["age"] = maybe_edge_case(
            rng, inputs["age"], None, nan, inf, 64.5, -3.0, 4000.0
        )
        inputs["contract_type"] = maybe_edge_case(
            rng, inputs["contract_type"], None, 9, -1
        )
        contributions = [
            {
                "feature": maybe_edge_case(rng, rng.choice(FEATURES), None, "Age", ""),
                "value": rng.choice(
                    [
                        0.0,
                        1.0,
                        2.0,
                        9.0,
                        -1.0,
                        2.5,
                        -2.5,
                        0.1 + 0.2,
                        1e-7,
                        2e23,
                        1e7,
                        None,
                        nan,
                    ]
                ),
                "contribution": maybe_edge_case(
                    rng, round(rng.uniform(-1, 1), 2), 0.0, None, nan, inf
                ),
            }
            for _ in range(rng.randint(0, 11))
        ]
        zero_contributions = [
            {"feature": "age", "value": 30.0, "contribution": 0.0},
            None,
        ]
        rows.append(
            _random_request(rng, request_id)
            | {
                "model_version": rng.choice(
                    ["v0", "v1", "v2", "v3", "v12", "gone", "unknown", None]
                ),
                "inputs": None if request_id % 100 == 0 else inputs,
                "prediction": rng.choice([0, 0, 1, 1, 2, None]),
                "probability": maybe_edge_case(
                    rng,
                    rng.choice([0.35, 0.5, 0.6, 0.0625, rng.random()]),
                    None,
                    nan,
                    1.5,
                ),
                "latency_s": maybe_edge_case(
                    rng, rng.choice([0.001, rng.random()]), None, nan
                ),
                "contributions": maybe_edge_case(
                    rng, contributions, None, zero_contributions
                ),
            }
        )
    rows.append(
        rows[1]
        | {
            "request_id": 1,
            "instance_id": 8,
            "ts": at(9e5),
            "inputs": GOOD_BODY,
            "prediction": None,
        }
    )
    return with_duplicates(rng, rows)


def metric_samples():
    rng, rows = Random(6), []
    escaped_label = 'endpoint="/a,le=\\"2\\",status=\\"1\\"} \\\\n\\n"'
    bucket_labels = [
        'le="0.1"',
        'le="0.5"',
        'le="10"',
        'le="2e0"',
        'le="+Inf"',
        'le="soon"',
        'tle="1"',
        'le=""',
    ]
    counters = [
        (f"predict_{name}", "")
        for name in ("total", "errors_total", "churn_total", "no_churn_total")
    ]
    counters += [
        ("predict_probability_sum", ""),
        ("predict_probability_count", ""),
        ("predict_total", 'x="1"'),
    ]
    counters += [
        ("http_requests_total", labels)
        for labels in (f'{escaped_label},status="200"', 'status="500"', escaped_label)
    ]
    counters += [
        (f"{name}_bucket", le)
        for name in ("predict_latency_seconds", "feature_age")
        for le in bucket_labels
    ]
    counters += [
        ("http_request_duration_seconds_bucket", f"{first_label},{le}")
        for first_label in (escaped_label, 'endpoint=""', 'a="b"')
        for le in bucket_labels[3:6]
    ]
    counters += [
        ("feature_contract_type_total", labels)
        for labels in ('contract_type="0"', 'contract_type="1"', "")
    ]
    for instance, scrape_times in enumerate(
        [range(0, 4_000, 15), [7, 22.000001, 30, 16_190, 16_200, 16_205, 2e5], [5]]
    ):
        values = dict.fromkeys(counters, 0.0)
        for seconds in scrape_times:
            for series in counters:
                values[series] = rng.randint(0, 3) + (
                    values[series] if rng.random() > 0.03 else 0.0
                )
            gauges = {
                ("up", ""): rng.choice([0.0, 0.0, 1.0, 1.0, 2.0]),
                ("app_start_time_seconds", ""): 1.7e9 + seconds // 900,
                (
                    "model_info",
                    f'type="version=\\"x\\"",version="v{rng.randint(1, 2)}"',
                ): 1.0,
                ("model_info", 'type="no version"'): 1.0,
                ("model_info", 'version="v9"'): 0.0,
            }
            for (metric, labels), value in (values | gauges).items():
                if rng.random() > 0.1:
                    sample = {
                        "metric": metric,
                        "label_set": labels,
                        "value": maybe_edge_case(rng, value, value, nan, inf),
                    }
                    rows.append(sample | {"instance_id": instance, "ts": at(seconds)})
    rows += [
        {"instance_id": 7, "metric": "up", "label_set": "", "ts": at(0), "value": 1.0}
    ]
    rows += [
        {
            "instance_id": 7,
            "metric": "other",
            "label_set": "",
            "ts": at(300),
            "value": nan,
        }
    ]
    return with_duplicates(rng, rows)


def scrape_pages():
    valid_page = '# HELP a\n\nup 5\na 1\na 2\nb:c{z="} ",a="\\""} -1.5e3\nd{} NaN\ne +Inf\nf -Inf\npredict_total 777\n'
    invalid_lines = [
        "9a 1",
        "a 1 1700000000",
        "a{b=c} 1",
        'a{b="c"',
        "a",
        "a 1e999",
        "a Inf",
        "a 1\r",
        " a 1",
        "<html>",
    ]
    bodies = [valid_page, None, "", *[f"fine 1\n{line}" for line in invalid_lines]]
    rows = [
        {"instance_id": 0, "ts": at(15 * index + 30), "body": body}
        for index, body in enumerate(bodies)
    ]
    rows += [
        {"instance_id": 5, "ts": at(index + 30), "body": body}
        for index, body in enumerate(bodies)
    ]
    rows += [
        {"instance_id": 5, "ts": at(seconds), "body": valid_page}
        for seconds in (29.999999, 30 * 86_400 + 30)
    ]
    return with_duplicates(Random(7), rows)


def model_versions():
    data_hash = hashlib.sha256(HEADER.encode()).hexdigest()
    params = {"clf__max_depth": 3, "clf__rate": 0.1, "clf__subsample": 1.0}
    valid_version = hashlib.sha256(f"{data_hash}:42:gbm:{params}".encode()).hexdigest()
    metadata = {
        "data_hash": data_hash,
        "random_state": 42,
        "best_params": dict(reversed(params.items())),
    }
    metadata |= {
        "model_type": "trees",
        "feature_cols": ["b", "a", "B", "b"],
        "raw_feature_cols": ["a"],
    }
    metadata |= {
        "cv_f1": 0.7,
        "val_f1": 1,
        "val_roc_auc": "0.9",
        "train_f1": None,
        "Val_x": 2,
        "train_ok": True,
    }
    class_report = {
        "0": {"precision": 1e-9, "f1-score": "x", "support": 3},
        "1": 5,
        "macro avg": {},
        "accuracy": 0.5,
    }
    overrides = [
        {"model_type": "", "feature_cols": None, "best_params": {}},
        {"best_params": None, "model_type": None},
        {
            "best_params": {
                "z": 2.50,
                "clf__clf__a": 100.0,
                "Z": -1,
                "clf__tiny": 0.0001,
            }
        },
        {"best_params": {"clf__loss": "log"}},
        {"random_state": 42.5},
        {"random_state": "42"},
        {"data_hash": 7},
        {"best_params": [1], "val_f1": 0.25},
    ]
    payloads = [json.dumps(metadata | override) for override in overrides]
    payloads += [None, "[]", payloads[0][:-1], payloads[0] + "}", "{}"]
    scores = [0.72, 0.7199, 1, "0.9", None, 0.8, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9, 0.9]
    versions = [*[f"v{index}" for index in range(len(payloads))], valid_version]
    rows = [
        {
            "model_version": version,
            "modified_at": at(index // 4),
            "run_id": None if index % 4 == 2 else index // 2,
            "files": ["model.bin", "metadata.json"],
            "metadata": payload,
            "eval_report": json.dumps(
                {
                    "model_version": version,
                    "test_f1": f1,
                    "test_recall": index / 100,
                    "classification_report": class_report,
                }
            ),
        }
        for index, (version, payload, f1) in enumerate(
            zip(versions, [*payloads, json.dumps(metadata)], scores, strict=True)
        )
    ]
    rows[6]["files"], rows[7]["files"] = ["Model.bin", None, "metadata.json"], []
    rows[8]["eval_report"], rows[9]["eval_report"] = None, rows[9]["eval_report"][:-1]
    rows[10]["eval_report"] = rows[10]["eval_report"].replace(
        '"v10"', '" a,\\"b\\"\\n"'
    )
    return rows


def run_log():
    rng = Random(8)
    hashes = [
        hashlib.sha256(HEADER.encode()).hexdigest(),
        hashlib.sha256(b"").hexdigest(),
    ]
    choices = {
        ("param", "data_hash"): [*hashes, hashes[0], None],
        ("param", "max_depth"): ["3", None],
        ("metric", "val_f1"): ["0.7", "0.70", " 8e-1", "0.9", "NaN", "1d", None],
        ("metric", "cv_f1"): ["NaN", None],
        ("Metric", "val_f1"): ["1"],
        ("metric", "eval_f1"): ["0.5", "0.72", None],
        ("tag", "evaluation.status"): ["completed", "Completed", None],
        ("tag", "code.commit"): ["abc", None],
    }
    entries = [
        (run_id, *key)
        for run_id in range(150)
        for key in choices
        for _ in range(rng.randint(0, 2))
    ]
    timestamps = [at(0), at(0), at(1), datetime(2999, 1, 1)]
    return [
        {"entry_id": entry_id, "run_id": run_id, "kind": kind, "name": name}
        | {
            "value": rng.choice(choices[kind, name]),
            "logged_at": rng.choice(timestamps),
        }
        for entry_id, (run_id, kind, name) in enumerate(entries)
    ]


def search_fits():
    rng, rows = Random(9), []
    for run_id, grid, n_candidates in [
        (1, "full", 200),
        (2, "light", 4),
        (3, "Light", 2),
        (4, "light", 1),
    ]:
        for candidate in range(n_candidates):
            params = {
                "n_estimators": 200 + candidate % 2 * 100,
                "max_depth": 3 + candidate // 2 * 2,
            }
            params |= {"learning_rate": 0.1, "subsample": 0.8, "min_samples_leaf": 5}
            for fold in range(-1, 6 if run_id < 4 else 3):
                scores = {
                    name: rng.choice([0.5, 0.75])
                    for name in ("train_f1", "test_f1", "fit_seconds")
                }
                scores = {
                    name: maybe_edge_case(rng, value, value, None, nan, inf)
                    for name, value in scores.items()
                }
                rows.append(
                    {
                        "run_id": run_id,
                        "grid": grid,
                        "candidate": candidate,
                        "fold": fold,
                    }
                    | params
                    | scores
                )
    return with_duplicates(rng, rows)


def run_scores():
    rng = Random(10)
    runs = {
        0: (900, lambda churn: (churn, min(rng.random() * 0.7 + churn * 0.4, 1.0))),
        1: (200, lambda churn: (churn, rng.choice([0.0, -0.0, 0.5, 1.0]))),
        2: (30, lambda churn: (churn, 0.25)),
        3: (30, lambda churn: (1, 0.75 + churn / 8)),
        4: (30, lambda churn: (0, rng.random())),
        6: (400, lambda churn: (churn, 1 - rng.random() * 1e-12 / (1 + churn))),
        7: (5, lambda churn: (2, nan)),
    }
    rows = []
    for run_id, (n_rows, generate_sample) in runs.items():
        for _ in range(n_rows):
            churn, probability = generate_sample(rng.randint(0, 1))
            rows.append(
                {
                    "run_id": run_id,
                    "customer_id": rng.randint(0, 400),
                    "split": rng.choice(["train", "validation", "validation", "Train"]),
                    "churn": maybe_edge_case(rng, churn, churn, None, 2),
                    "probability": maybe_edge_case(
                        rng, probability, probability, None, nan, -0.1, 1.1
                    ),
                }
            )
    return with_duplicates(rng, rows)
