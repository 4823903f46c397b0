"""Small synthetic input tables that cover edge cases."""

from itertools import count
from pathlib import Path

import numpy as np

from tests.support import INF, NAN, at, write_table

CANDIDATES = [
    ("logistic_regression", 1, True, False, True),
    ("elastic_net", 2, False, True, True),
    ("knn", 3, True, True, True),
    ("kernel_svm", 4, True, True, True),
]


def write_edge_case_tables(data_dir: Path) -> None:
    write_corpus(data_dir, build_edge_case_datasets())
    write_table(data_dir, "candidate_models", CANDIDATES)
    write_table(data_dir, "machine_checks", machine_checks(80))
    _write_archive(data_dir)
    _write_predictions(data_dir)


def write_corpus(data_dir: Path, datasets: dict[int, tuple]) -> None:
    """Write the catalog, column and row tables for the given datasets.

    Each dataset is ``(catalog entry or None, [(column name, type)], rows)``. A cell holds a number, text or both.
    """

    def to_cell(value: object) -> dict | None:
        if value is None or isinstance(value, dict):
            return value
        return {"txt": value} if isinstance(value, str) else {"num": float(value)}

    row_ids = count(1)
    write_table(
        data_dir,
        "dataset_catalog",
        [
            (dataset_id, *entry)
            for dataset_id, (entry, _, _) in datasets.items()
            if entry
        ],
    )
    write_table(
        data_dir,
        "dataset_columns",
        [
            (dataset_id, pos, *col)
            for dataset_id, (_, cols, _) in datasets.items()
            for pos, col in enumerate(cols)
            if col
        ],
    )
    rows = [
        (
            next(row_ids),
            dataset_id,
            None if row is None else [to_cell(value) for value in row],
            at(pos),
        )
        for dataset_id, (_, _, dataset_rows) in datasets.items()
        for pos, row in enumerate(dataset_rows)
    ]
    write_table(data_dir, "dataset_rows", rows[::-1])


def build_edge_case_datasets() -> dict[int, tuple]:
    rng = np.random.default_rng(7)
    x, noise = rng.normal(size=(2, 90)).round(3)
    missing_values = [None, NAN, INF, -INF, {"num": None, "txt": "not a number"}]
    default_columns = [("x", "real"), ("y", "integer")]
    return {
        1: (
            ("gaps of every kind", 60.0, " y\t, "),
            [
                ("a.b", "real"),
                ("`c`", "nominal"),
                ("y", "nominal"),
                ("y", "integer"),
                ("Class", "boolean"),
            ],
            [
                *([value, "é", "yes", 1, 0] for value in missing_values),
                [0.0, "", "no", 2, 1],
                [-0.0, "", "no", 2, 1, "surplus"],
                [{"num": 0.0, "txt": "ignored"}, {"num": 5.0, "txt": ""}, "no", 2, 1],
                [0.0, "", "No", 2, 1],
                [7, "é", None, 3, 1],
                [9, "\U0001f600", "～", 4, None],
                [9, "～", "\U0001f600", 4, None],
                [100],
                [],
                None,
            ],
        ),
        2: (
            (None, 90.0, "price"),
            [(name, "real") for name in ("x", "twin", "stamp", "one", "nil", "price")],
            [
                [
                    a,
                    None if i % 9 == 0 else -3 * a + b / 10,
                    1.75e9 + i % 7,
                    7 if i % 2 else None,
                    None,
                    2 * a + b,
                ]
                for i, (a, b) in enumerate(zip(x, noise))
            ],
        ),
        3: (
            ("ten labelled rows", 50.0, "y"),
            default_columns,
            [[i, i % 2] for i in range(10)],
        ),
        4: (
            ("eleven labelled rows", 50.0, "y"),
            default_columns,
            [[i, i % 2] for i in range(11)],
        ),
        5: (("one row", 50.0, "y"), default_columns, [[1, 1]]),
        6: (("two targets", 70.0, "x,y"), default_columns, [[1, 2], [2, 1]]),
        7: (("wrong case", 70.0, "Y"), default_columns, [[1, 2], [2, 1], [4, 1]]),
        8: (("no rows", 70.0, "y"), default_columns, []),
        9: (("no columns", 70.0, "y"), [], [[1, 2]]),
        10: (None, default_columns, [[1, 2], [1, 2], [3, 5], [4, 4]]),
        11: (
            ("size unknown", NAN, "y"),
            default_columns,
            [[4, 4], [1, 2], [3, 5], [1, 2]],
        ),
        12: (
            ("only a target", 50.0, "y"),
            [("y", "real")],
            [[i * 2.5] for i in range(11)],
        ),
        13: (("unlabelled", 49.0, "y"), default_columns, [[i, None] for i in range(6)]),
        14: (
            ("a one-row class and a skipped position", 64.0, "y"),
            [("id", "string"), None, ("x", "real"), ("tail", "real"), ("y", "integer")],
            [
                [
                    f"id{i}",
                    5,
                    x[i],
                    1e9 if i < 4 else i % 5,
                    10 if i == 0 else 2 * (x[i] > 0),
                ]
                for i in range(64)
            ],
        ),
        15: (
            ("constant where both are present", 50.0, "y"),
            [("a", "real"), ("b", "real"), ("far", "real"), ("y", "real")],
            [
                [0.1, 1, 1.1, 3],
                [0.1, 2, 2.0, 3],
                [0.1, 3, 3.1, 3],
                [5, None, 1e12, 3],
                [6, None, None, 3],
            ],
        ),
        16: (
            ("learnable classes", 90.0, "label"),
            [
                ("x", "real"),
                ("noise", "real"),
                ("kind", "nominal"),
                ("label", "nominal"),
            ],
            [
                [
                    x[i],
                    noise[i],
                    "ab"[i % 2] if i % 11 else None,
                    "up" if x[i] > 0 else "down",
                ]
                for i in range(90)
            ],
        ),
        17: (
            ("no target named", None, None),
            [("t", "date")],
            [["2024-01-01"], ["2024-01-02"]],
        ),
    }


def machine_checks(n_rows: int) -> list[tuple]:
    rng, rows = np.random.default_rng(11), []
    for row_id in range(1, n_rows + 1):
        age, load, noise = (
            float(value) for value in rng.normal([8, 50, 0], [3, 10, 1]).round(2)
        )
        wear = age + load / 10 + noise / 2
        is_unlabelled = row_id % 10 == 0
        rows.append(
            (
                row_id,
                {3: NAN, 4: INF, 5: None}.get(row_id % 23, age),
                load,
                1.34 * load + noise,
                1e9 + row_id % 5,
                900.0 if row_id == 7 else -0.0 if row_id % 4 == 0 else abs(noise),
                None if row_id % 2 else 40.0 + row_id % 9,
                row_id % 3,
                None if row_id % 6 == 0 else 3,
                1.5 if row_id == 70 else None,
                None if row_id % 13 == 0 else row_id % 2 == 0,
                (
                    "unseen"
                    if row_id == 70
                    else ["north", "North", "süd", None][row_id % 4]
                ),
                ["day", "day ", "", "night", None][row_id % 5],
                None,
                (
                    None
                    if is_unlabelled
                    else "failing" if wear > 16 else "worn" if wear > 13 else "sound"
                ),
                {0: None, 1: NAN}.get(row_id % 14, 2 * wear),
            )
        )
    return [*rows, *((n_rows + i, *rows[1][1:]) for i in range(1, 10))]


def _write_archive(data_dir: Path) -> None:
    tasks = {
        101: "classification",
        102: "regression",
        103: "classification",
        104: "regression",
        105: "classification",
    }
    tasks |= {106: "regression", 107: "classification"}
    names = {
        101: 'a "quoted", name\r\nover two lines',
        102: "",
        103: None,
        104: " padded\\ ",
        105: "lone\rreturn",
    }
    write_table(
        data_dir,
        "meta_records",
        [
            (
                i,
                names.get(i, "名前"),
                task,
                i,
                3,
                float(i),
                [NAN, 2.0, INF, None][i % 4],
                None,
                1.0,
                *[i / 7] * 12,
            )
            for i, task in tasks.items()
        ],
    )
    runs = [
        (1, 101, "knn", 0.9, 1.0, 0.1, False, "", at(1)),
        (2, 101, "knn", 0.625, None, -1.0, False, None, at(2)),
        (3, 101, "logistic_regression", 0.625, 10.0, 0.2, False, "", at(2)),
        (4, 101, "Unlisted", 0.625, NAN, INF, False, "", at(2)),
        (
            6,
            101,
            "kernel_svm",
            -INF,
            90.0,
            0.0,
            True,
            'out of "time"\r\n\U0001f600 \\',
            at(3),
        ),
        (5, 101, "kernel_svm", 0.99, 2.0, 0.1, False, "", at(3)),
        (7, 102, "knn", -3.2, 1.0, 0.0, False, "", at(1)),
        (8, 102, "elastic_net", -1.6, 0.1, 0.01, False, "", at(1)),
        (9, 102, "kernel_svm", NAN, 4.0, 0.5, False, "", at(1)),
        (10, 103, "knn", None, 1.0, 0.1, True, "failed", at(1)),
        (11, 104, "knn", 0.0, 1.0, 0.1, False, "", at(1)),
        (12, 104, "elastic_net", -2.0, 1.0, 0.1, False, "", at(1)),
        (13, 105, "knn", 0.01, 1.0, 0.1, False, "", at(1)),
        (14, 105, "kernel_svm", 0.0, 1.0, 0.1, False, "", at(1)),
        (15, 106, "knn", -5.0, 1.0, 0.1, False, "", at(1)),
        (16, 106, "always_skipped", 0.5, 1.0, 0.1, True, "", at(1)),
        (17, 2, "knn", -0.7, 1.0, 0.1, False, "", at(1)),
        (18, 2, "elastic_net", None, 1.0, 0.1, True, "", at(1)),
        (19, 16, "knn", 0.8, 1.0, 0.1, False, "", at(1)),
        (20, 16, "knn", None, 1.0, 0.1, True, "failed again", at(2)),
    ]
    write_table(data_dir, "model_runs", runs + runs[:4])
    scores = {
        (101, "accurate"): {
            "knn": 800.0,
            "logistic_regression": 800.0,
            "Unlisted": 799.0,
            "kernel_svm": -800.0,
        },
        (101, "fast"): {"knn": NAN, "logistic_regression": 0.0, "Unlisted": -0.0},
        (102, "accurate"): {"knn": 2.0, "elastic_net": 1.0, "kernel_svm": INF},
        (103, "accurate"): {"knn": 1.0},
        (104, "fast"): {"knn": None, "elastic_net": -1.0},
        (105, "accurate"): {"knn": 1.0, "kernel_svm": 2.0},
        (105, "Fast"): {"knn": 1.0},
    }
    rows = [
        (*key, *entry)
        for key, model_scores in scores.items()
        for entry in model_scores.items()
    ]
    write_table(data_dir, "ranker_scores", rows)
    write_table(
        data_dir,
        "automl_results",
        [
            *[(101, "b", 0.7, 5.0, None)] * 2,
            (101, "a", 0.7, NAN, None),
            (101, "a", 0.99, 5.0, "crashed"),
            (101, "c", NAN, 5.0, None),
            (103, "a", -1.0, None, None),
            (999, "a", 0.5, 1.0, ""),
        ],
    )


def _write_predictions(data_dir: Path) -> None:
    predictions = {
        (101, "knn"): [
            ("1", "1.0"),
            ("1", "1"),
            ("-2", "1.0"),
            ("-2", "-2.0"),
            ("3", "4.0"),
            (None, "1"),
            ("1", None),
        ],
        (101, "kernel_svm"): [("1", "1.0"), ("1", "1"), ("-2", "1.5")],
        (103, " odd, name\n"): [("", ""), ("a", "A"), ("a ", "a")],
        (103, ""): [("", ""), ("a", "A"), ("a ", "a")],
        (105, "knn"): [("a", "b"), ("1\n", "1.0")],
        (107, "knn"): [(str(i % 3), f"{i % 2}.0") for i in range(70)],
        (102, "knn"): [
            (" 1.5 ", "+1e0"),
            (".5", "5."),
            ("nan", "1"),
            ("1", "inf"),
            ("1d", "1"),
            ("1e999", "1"),
        ],
        (102, "elastic_net"): [("2", "3"), ("2\n", "2"), ("", "1"), ("٣", "3")],
        (104, "knn"): [("0.1", "0.1")] * 3,
        (104, "elastic_net"): [("0.1", "0.2")] * 3,
        (999, "knn"): [("1", "1")],
    }
    rows = [
        (*key, 100 - i, i % 2, *pair)
        for key, pairs in predictions.items()
        for i, pair in enumerate(pairs)
    ]
    write_table(data_dir, "fold_predictions", rows + rows[::3])
