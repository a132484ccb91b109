"""Small input tables covering edge cases. All rows, addresses and malformed lines are synthetic test data."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    DAY,
    create_arrow_table,
    timestamp_at,
    make_raw_row,
    make_bronze_row,
)
from txnrisk.schema import FEATURES
from txnrisk.sources.inputs import TABLES

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
USERS = ["ann", "Ann", "ann ", "", "bo", "cy", "kiosk", "￮", "\U0001f4b3"]
MERCHANTS = ["kiosk", "Kiosk", "", "mall", "inn", "tankstelle-ö", None]
CATEGORIES = ["grocery", "travel", "Travel", "luxury_goods", "gas_station", "", None]
BAD_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0, 10_000.0, 1e12]
BAD_TIMESTAMPS = [
    None,
    "",
    "2025-02-29 10:00:00",
    "2025-11-03 24:00:00",
    "2025-11-03 10:00:60",
    "2025-11-3 10:00:00",
    "2025-11-03T10:00:00",
    "2025-11-03 10:00:00.5",
    " 2025-11-03 10:00:00",
    "2025-11-03 10:00:00\n",
    "２０２５-11-03 10:00:00",
]
HISTORY_END = 70 * DAY


def _generate_skewed_fields(rng: random.Random) -> dict:
    """Generate random fields with key skew: one user and one merchant each get about a third of the rows."""
    return {
        "user_id": "guest" if rng.random() < 0.35 else rng.choice(USERS),
        "merchant_id": "chain" if rng.random() < 0.35 else rng.choice(MERCHANTS),
        "amount": round(rng.lognormvariate(4, 1.4), 2),
        "currency": rng.choice(["USD", "usd", " eur", "zł", "", None]),
        "merchant_category": rng.choice(CATEGORIES),
        "location_country": rng.choice(["US", "US", "us", "US ", "MX", "", None]),
        "is_foreign": rng.choice([0, 0, 1, None]),
        "ip_address": rng.choice(["198.51.100.1", "", None]),
        "is_fraud": rng.choice([0, 0, 0, 0, 1, None]),
    }


def history(rng: random.Random) -> list[dict]:
    event_offsets = (
        rng.randrange(70 * 48) * 1_800 + rng.choice([0, 0, 0.5, 1]) for _ in range(450)
    )
    rows = [
        make_bronze_row(f"t{n}", offset, **_generate_skewed_fields(rng))
        for n, offset in enumerate(event_offsets)
    ]
    for row in rng.sample(rows, 60):
        updates = dict(
            rng.sample(sorted(_generate_skewed_fields(rng).items()), 3)
        ) | rng.choice([{}, {}, {"amount": 0.0}])
        ingestion_fields = {
            "ingestion_ts": timestamp_at(HISTORY_END + rng.randrange(3 * DAY)),
            "ingestion_source": "office",
        }
        rows.append(row | updates | ingestion_fields)
    rows += rng.sample(rows, 30)
    rows += [
        make_bronze_row("stuck", 5, loaded=100 + n // 2 * 4_000, amount=1.0 + n // 2)
        for n in range(60)
    ]
    rows += [
        make_bronze_row(f"amount{n}", 50, amount=amount)
        for n, amount in enumerate(BAD_AMOUNTS)
    ]
    rows += [
        make_bronze_row(None, 1),
        make_bronze_row(None, 1),
        make_bronze_row(None, 2),
        make_bronze_row("", 3),
        make_bronze_row("no-user", user_id=None),
    ]
    rows += [
        make_bronze_row("no-time", None),
        make_bronze_row("revived", 9, amount=None),
        make_bronze_row("revived", 9, loaded=DAY),
    ]
    for user in ("edges", "guest"):
        boundary_offsets = [
            0,
            0.25,
            0.25,
            3_600.9,
            3_601,
            DAY,
            DAY + 1,
            7 * DAY,
            7 * DAY + 1,
            14 * DAY + 1,
        ]
        rows += [
            make_bronze_row(f"{user}{n}", offset, user_id=user, ip_address=None)
            for n, offset in enumerate(boundary_offsets)
        ]
    rows += [
        make_bronze_row(
            f"burst{n}", 20 * DAY, **_generate_skewed_fields(rng) | {"user_id": "guest"}
        )
        for n in range(25)
    ]
    amounts_by_user = {
        "steady": [19.99] * 13,
        "close": [9_999.97, 9_999.99, 9_999.98, 9_999.99],
        "fractions": [0.001, 0.0049, 12.3456789, 500.0, 500.0001],
        "ladder": [1.0] * 20 + [1.9**n for n in range(1, 14)],
        "on-the-limit": [5.0] * 17 + [4.0, 6.0],
        "once": [0.01],
    }
    for user, amounts in amounts_by_user.items():
        common_fields = {
            "user_id": user,
            "merchant_id": f"{user}-shop",
            "ip_address": None,
            "is_foreign": None,
        }
        rows += [
            make_bronze_row(
                f"{user}{n}", 40 * DAY + n * 900, amount=amount, **common_fields
            )
            for n, amount in enumerate(amounts)
        ]
    rows.append(
        make_bronze_row(
            "unlabelled",
            9,
            user_id="unknown",
            merchant_id="unknown-shop",
            is_fraud=None,
        )
    )
    rows.append(
        make_bronze_row("early", HISTORY_END, loaded=HISTORY_END - 500, user_id="bo")
    )
    path_nodes = rng.sample(range(24), 24)
    for edge_id, edge in enumerate(zip(path_nodes, path_nodes[1:])):
        rows += [
            make_bronze_row(
                f"link{edge_id}-{n}",
                edge_id,
                user_id=f"ring{n}",
                ip_address=f"203.0.113.{edge_id}",
            )
            for n in edge
        ]
    for size in (10, 11):
        shared_ip_users = [f"cafe{size}-{n}" for n in range(size)]
        rows += [
            make_bronze_row(user_id, user_id=user_id, ip_address=f"cafe {size}")
            for user_id in shared_ip_users
        ]
    rows += [
        make_bronze_row(f"pair{n}", n, user_id=user, ip_address="2001:db8::1")
        for n, user in enumerate(USERS[-2:])
    ]
    rows += [
        make_bronze_row(
            f"public{n}", n, user_id=f"passer{n}", ip_address="198.51.100.1"
        )
        for n in range(3)
    ]
    return rng.sample(rows, len(rows))


def feed(rng: random.Random) -> list[dict]:
    rows = [
        make_raw_row(
            f"new{n}",
            HISTORY_END + rng.randrange(9 * 48) * 1_800,
            **_generate_skewed_fields(rng),
        )
        for n in range(120)
    ]
    rows += [
        make_raw_row(
            f"late{n}", rng.randrange(HISTORY_END), **_generate_skewed_fields(rng)
        )
        for n in range(10)
    ]
    rows += [
        make_raw_row(
            f"t{n}", rng.randrange(HISTORY_END), **_generate_skewed_fields(rng)
        )
        for n in range(12)
    ]
    rows += [
        make_raw_row(f"t{20 + n}", amount=amount)
        for n, amount in enumerate(BAD_AMOUNTS)
    ]
    rows += [
        make_raw_row(f"time{n}", timestamp=text)
        for n, text in enumerate(BAD_TIMESTAMPS)
    ]
    rows += [
        make_raw_row("once0", amount=0.0),
        make_raw_row("close1", user_id="ann"),
        make_raw_row("amount4", HISTORY_END),
    ]
    rows.append(
        make_raw_row(
            "first-ever", HISTORY_END, user_id="stranger", merchant_id="pop-up"
        )
    )
    rows += rng.sample(rows, 25)
    return rng.sample(rows, len(rows))


def generate_landing_lines(rng: random.Random) -> list[dict]:
    valid_line = json.dumps(make_raw_row("line"))
    lines = [
        json.dumps(make_raw_row(f"line{n}", n, **_generate_skewed_fields(rng)))
        for n in range(20)
    ]
    lines += [
        json.dumps(make_raw_row("line", timestamp=text)) for text in BAD_TIMESTAMPS
    ]
    field_overrides = {
        "amount": ["48.10", "NaN", True, {"value": 7}, [1], 7, -1e300, 10**30, None],
        "is_fraud": ["1", True, 0.5, 1.0, 2**31, -(2**31), 10**25],
        "user_id": [7, False, ["ann"], " padded ", 'quote " and \\'],
        "Amount": ["ignored"],
        "basket": [[{"amount": "ignored", "note": "x" * 5_000}]],
    }
    lines += [
        json.dumps(make_raw_row("line") | {name: value})
        for name, values in field_overrides.items()
        for value in values
    ]
    lines += [
        valid_line,
        valid_line,
        f"  {valid_line}\t",
        "{}",
        '{"amount":1e2}',
        valid_line[:-1],
        valid_line[:40],
        valid_line + "x",
        valid_line + valid_line,
    ]
    lines += [
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        valid_line + "]}",
        valid_line.replace('"', "'"),
    ]
    lines += [
        '{"user_id":{"a":1,"a":2}}',
        '{"basket":{"a":1,"a":2}}',
        json.dumps({"user_id": '\\"' * 20_000}),
    ]
    lines += ["", " ", "null", "7", '"text"', "# end"]
    return [
        {"line_id": n, "file_name": f"day/sender_{n % 3}.jsonl", "line": line}
        for n, line in enumerate(lines)
    ]


def holdout_scores(rng: random.Random) -> list[dict]:
    score_samplers = {
        "spread": lambda label: min(1.0, rng.random() * 0.8 + 0.3 * label),
        "tied": lambda label: rng.choice(
            [0.0, 0.07, 0.1, 0.29, 0.3, 0.5, 0.57, 0.7, 1.0]
        ),
        "crowded": lambda label: 1e-12 * (rng.random() + label / 2),
        "unusable": lambda label: rng.choice([None, math.nan, -0.1, 1.1]),
        "not-a-run": lambda label: 0.5,
    }
    rows = []
    for run_id, sample_score in score_samplers.items():
        for n in rng.sample(range(470), 300):
            label = rng.choice([0, 0, 0, 0, 0, 1, None])
            rows.append(
                {
                    "transaction_id": f"t{n}",
                    "run_id": run_id,
                    "score": sample_score(label or 0),
                    "is_fraud": label,
                }
            )
    for run_id, label in (("only/legit", 0), ("only-fraud", 1)):
        single_class_fields = {"run_id": run_id, "is_fraud": label}
        rows += [
            single_class_fields | {"transaction_id": f"{run_id}{n}", "score": n / 8}
            for n in range(9)
        ]
    return rows + rng.sample(rows, 100)


def endpoint_requests(rng: random.Random) -> list[dict]:
    def generate_numeric_fields(count: int) -> list[str]:
        return [str(round(rng.lognormvariate(1, 2), 3)) for _ in range(count)]

    valid_fields = ["", "NaN", "-3", "1e3", "2.5E-2", "007"]
    fields = [
        *valid_fields,
        "nan",
        "Infinity",
        "1e999",
        " 1",
        "+1",
        "1.",
        ".5",
        "1d",
        "٣",
        "1\n",
    ]
    payloads = [",".join(generate_numeric_fields(25)) for _ in range(60)] + [
        ",".join([*generate_numeric_fields(24), field]) for field in fields
    ] * 3
    payloads += [
        None,
        "",
        "," * 24,
        ",".join(generate_numeric_fields(24)),
        ",".join(generate_numeric_fields(26)),
        "1," * 9_000,
        ",".join(FEATURES),
    ] * 2
    rows = [
        {
            "request_id": n,
            "received_at": timestamp_at(n * 400),
            "model_id": rng.choice([2, 7, 7, 7, 99, None]),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 30)


def generate_random_tree(rng: random.Random, num_splits: int) -> dict:
    """Generate an unbalanced tree with shuffled node IDs and invalid placeholder splits on its leaves."""
    num_nodes = 2 * num_splits + 1
    unused_ids = rng.sample(range(1, num_nodes), num_nodes - 1)
    leaves = [0]
    leaf_defaults = {
        "split_feature": 99,
        "split_value": -1.0,
        "left_child": -1,
        "right_child": -1,
    }
    tree = {name: [value] * num_nodes for name, value in leaf_defaults.items()}
    for _ in range(num_splits):
        node = leaves.pop(rng.randrange(len(leaves)))
        feature = rng.randrange(len(FEATURES))
        is_integer = FEATURES[feature].startswith(("is_", "txn_count", "hour", "day"))
        tree["split_feature"][node] = feature
        tree["split_value"][node] = (
            float(rng.choice([1, 1, 2, 5])) if is_integer else rng.lognormvariate(1, 2)
        )
        tree["left_child"][node], tree["right_child"][node] = children = (
            unused_ids.pop(),
            unused_ids.pop(),
        )
        leaves += children
    return tree | {"node_value": [rng.uniform(-0.4, 0.4) for _ in range(num_nodes)]}


def model_trees(rng: random.Random) -> list[dict]:
    rows = [
        generate_random_tree(rng, rng.choice([0, 3, 20]))
        | {"tree_id": model_id * 100 + n, "model_id": model_id, "boost_round": n}
        for model_id, num_trees in ((2, 1), (5, 51), (7, 55))
        for n in range(1, num_trees + 1)
    ]
    return rng.sample(rows, len(rows))


METRIC_BODIES = [
    '{\n  "roc_auc": 0.9,\n  "f1": 0.5, "precision": 1, "recall": 0.25\n}',
    '{"roc_auc": 0.8999}',
    '{"roc_auc": 0.95, "f1": NaN, "recall": "high"}',
    '{"roc_auc": 0.95, "f1": {"a": 1, "a": 2}, "true_positives": 7, "false_positives": 0.5}',
    '{"roc_auc": 9.1e-1, "history": [{"roc_auc": 0.1}]}',
    '{"roc_auc": 1}',
    '{"roc_auc": NaN, "f1": 0.7}',
    '{"roc_auc": Infinity}',
    '{"roc_auc": "0.99"}',
    '{"roc_auc": true}',
    '{"roc_auc": null}',
    '{"ROC_AUC": 0.99, "test": {"roc_auc": 0.99}}',
    '{"roc_auc": 0.99, "f1": 0.',
    '{"roc_auc": 0.99} and more',
    '[{"roc_auc": 0.99}]',
    "",
    None,
]


def generate_runs_and_metric_files() -> tuple[list[dict], list[dict]]:
    def make_run(
        run_id: str, offset: int, tenant: str = "_north/ 1=%*", model_name: str = "risk"
    ) -> dict:
        return {
            "run_id": run_id,
            "tenant": tenant,
            "model_name": model_name,
            "started_at": timestamp_at(offset),
            "max_depth": 6,
        }

    runs = [
        make_run("spread", 0),
        make_run("tied", 10),
        make_run("crowded", 10),
        make_run("unusable", 11),
        make_run("only/legit", 122 * DAY),
    ]
    runs += [make_run("only-fraud", 0, tenant=""), make_run("no-file", 5, "south")]
    objects = {}
    for tenant in ("south", "South"):
        for n, body in enumerate(METRIC_BODIES):
            runs.append(make_run(f"{tenant}{n}", n * DAY + 3_661, tenant))
            run_timestamp = f"{runs[-1]['started_at']:%Y%m%d%H%M%S}"
            objects[
                f"create_factory/risk/{tenant}_risk_{run_timestamp}/artifacts/metrics.json"
            ] = (body, 0)
            objects[
                f"create_factory/risk/{tenant}_risk_{run_timestamp}/artifacts/metrics.json.tmp"
            ] = (METRIC_BODIES[5], 9)
            prefix = (
                f"create_experiment/{tenant}/create_model_year_2025/run_id_{tenant}{n}"
            )
            objects[f"{prefix}/z-older/metrics.json"] = (METRIC_BODIES[1], 0)
            objects[f"{prefix}/a/metrics.json"] = (METRIC_BODIES[5], 1)
            objects[f"{prefix}/b/metrics.json"] = (body, 1)
            objects[f"{prefix}/b/Metrics.json"] = (METRIC_BODIES[5], 2)
    runs.append(make_run("south5-twin", 5 * DAY + 3_661, "south"))
    objects["create_experiment/run_id_spread/run_id_tied/metrics.json"] = (
        METRIC_BODIES[0],
        0,
    )
    objects["create_experiment/x/run_id_only/legit/metrics.json"] = (
        METRIC_BODIES[3],
        0,
    )
    objects["create_experiment/x/run_id_only/other/metrics.json"] = (
        METRIC_BODIES[5],
        5,
    )
    return runs, [
        {"object_key": key, "body": body, "written_at": timestamp_at(offset)}
        for key, (body, offset) in objects.items()
    ]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, table_schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    runs, metric_files = generate_runs_and_metric_files()
    return write_tables(
        output_dir,
        transactions_raw=history(rng),
        transaction_feed=feed(rng),
        feed_lines=generate_landing_lines(rng),
        holdout_scores=holdout_scores(rng),
        endpoint_requests=endpoint_requests(rng),
        model_trees=model_trees(rng),
        training_runs=runs,
        metric_files=metric_files,
    )
