"""Synthetic test exports covering edge cases: ties, boundary values, duplicates and malformed data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoplore.sources.schemas import (
    EVENT_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_EXPORTS,
)

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NUMBER = pa.int64()
_VECTOR = pa.list_(pa.float32())
_SCHEMAS = {
    **{
        SOURCE_EXPORTS[source]: dict.fromkeys(columns, _TEXT)
        for source, columns in SOURCE_COLUMNS.items()
    },
    "raw_order_updates": {
        "update_id": _NUMBER,
        "exported_at": _TIME,
        **dict.fromkeys(ORDER_COLUMNS, _TEXT),
    },
    "clickstream_drops": {"file_name": _TEXT, "landed_at": _TIME, "csv_text": _TEXT},
    "served_user_factors": {
        "user_int": _NUMBER,
        "customer_unique_id": _TEXT,
        "features": _VECTOR,
    },
    "served_item_factors": {
        "item_int": _NUMBER,
        "product_id": _TEXT,
        "features": _VECTOR,
    },
    "score_requests": {
        "request_id": _NUMBER,
        "received_at": _TIME,
        "request_body": _TEXT,
    },
    "model_runs": {
        **dict.fromkeys(["run_id", "experiment", "run_name", "run_status"], _TEXT),
        **dict.fromkeys(["start_time", "end_time"], _TIME),
        "run_params": pa.list_(pa.struct({"param_name": _TEXT, "param_value": _TEXT})),
        "run_metrics": pa.list_(
            pa.struct({"metric_name": _TEXT, "metric_value": pa.float64()})
        ),
    },
    "model_registry": {
        "model_name": _TEXT,
        "model_version": _NUMBER,
        "run_id": _TEXT,
        "model_uri": _TEXT,
        "registered_at": _TIME,
    },
}

# Year boundaries, DST transitions in the session time zone, and the split dates used by the jobs.
_EDGE_CASE_DATES = (
    "2016-12-31 2017-01-01 2017-02-19 2017-07-01 2017-09-29 2017-10-01 2017-10-15 2017-12-31 2018-01-01 2018-04-01 "
    "2018-05-22 2018-06-01 2018-06-30 2018-08-20"
).split()
_EDGE_CASE_TIME_GAPS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 10, 30, 60, 90, 150, -30, -60, 7 * 24 * 60)
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "NaT",
    "09/03/2018 14:05",
    "2018-02-30 10:00:00",
    "2018-03-09 24:00:00",
    "0000-00-00",
]
_PRICES = [
    "10",
    "10.0",
    "25.50",
    "25.50",
    "100",
    "100.01",
    "399.9",
    " 57.5 ",
    "1.2e2",
    "0",
    "-10",
    ".5",
    "+3.",
]
_INVALID_PRICES = [None, "", "12,5", "$9.90", "NaN", "Infinity", "1e39", "1f", "n/a"]

PERSON_IDS = [f"person-{i}" for i in range(25)] + [
    "Person-1",
    "pérson",
    "guest-order-3",
    "\U0001f600",
    "Ａ",
]
PRODUCT_IDS = [f"product-{i}" for i in range(30)] + ["NaN", " nan", "PRODUCT-1"]


def write_exports(folder: Path, **exports: list[dict]) -> str:
    """Write every export to `folder`. Omitted exports are written empty, and omitted values as null."""
    folder.mkdir(parents=True, exist_ok=True)
    for export_name in _SCHEMAS:
        write_export(
            folder / f"{export_name}.parquet", export_name, exports.get(export_name, [])
        )
    return str(folder)


def write_export(path: Path, export_name: str, rows: list[dict]) -> None:
    """Write `rows` to a Parquet file using the schema of `export_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[export_name])), path)


def read_export(data_dir: str, export_name: str) -> list[dict]:
    """Read all rows of an export."""
    return pq.read_table(f"{data_dir}/{export_name}.parquet").to_pylist()


def generate_edge_case_exports(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every export, keyed by export name."""
    gen = _RandomDataGenerator(seed)
    return {
        "raw_orders": gen.repeated(
            [gen.order(i) for i in range(160)] + [{"order_id": ""}]
        ),
        "raw_order_items": gen.repeated(
            [item for i in range(5, 175) for item in gen.lines(i)]
        ),
        "raw_customers": [gen.customer(i) for i in range(3, 95)],
        "raw_products": [gen.product(product_id) for product_id in PRODUCT_IDS[3:]],
        "raw_clickstream": gen.repeated([gen.event(i) for i in range(1500)]),
        "raw_order_updates": gen.repeated([gen.update(i) for i in range(80)]),
        "clickstream_drops": [gen.drop(i) for i in range(40)],
        "served_user_factors": gen.vectors(
            "user_int", "customer_unique_id", [*PERSON_IDS[::2], "stranger"]
        ),
        "served_item_factors": gen.vectors(
            "item_int", "product_id", [*PRODUCT_IDS[5:], "nan"]
        ),
        "score_requests": gen.repeated([gen.request(i) for i in range(60)]),
        "model_runs": [gen.run(i) for i in range(60)],
        "model_registry": [
            gen.version(name, version)
            for name in ("recsys-v1", "churn-v1")
            for version in (1, 2, 5)
        ],
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def repeated(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * 12
        return self.sample(rows, len(rows))

    def moment(self):
        jitter = self.mostly(
            timedelta(0), [timedelta(microseconds=1), timedelta(seconds=-1)]
        )
        return (
            datetime.fromisoformat(self.choice(_EDGE_CASE_DATES))
            + self.choice(_EDGE_CASE_TIME_GAPS)
            + jitter
        )

    def time_text(self):
        utc_time = self.moment()
        local_time = utc_time - timedelta(hours=3)
        variants = [
            str(utc_time),
            utc_time.isoformat() + "Z",
            local_time.isoformat() + "-03:00",
            f" {utc_time} ",
        ]
        return self.mostly(
            self.choice(variants), [*_INVALID_TIMESTAMPS, str(utc_time.date())]
        )

    def person(self):
        return self.mostly(
            self.choice(
                [PERSON_IDS[0], self.choice(PERSON_IDS), self.choice(PERSON_IDS)]
            ),
            [None, "", "visitor"],
        )

    def product_id(self):
        return self.mostly(
            self.choice(
                [PRODUCT_IDS[6], self.choice(PRODUCT_IDS), self.choice(PRODUCT_IDS)]
            ),
            [None, "", "nan"],
        )

    def order(self, index):
        return {
            "order_id": f"order-{index}",
            "customer_id": self.mostly(
                f"customer-{self.randrange(90)}", [None, "", "customer-7"]
            ),
            "order_status": self.mostly(
                "delivered", ["shipped", "Delivered", "a/b=c%20", "007", None, ""]
            ),
            **{column: self.time_text() for column in ORDER_TIMESTAMP_COLUMNS},
        }

    def update(self, update_id):
        return {
            "update_id": update_id,
            "exported_at": self.moment(),
            **self.order(self.randrange(120, 180)),
        }

    def lines(self, order_index):
        return [
            {
                "order_id": f"order-{order_index}",
                "order_item_id": item_id,
                "product_id": self.product_id(),
                "price": self.mostly(self.choice(_PRICES), _INVALID_PRICES),
                "freight_value": self.mostly(self.choice(_PRICES), _INVALID_PRICES),
            }
            for item_id in ["1", "2", " 01 ", "4.0", "2147483648"][
                : self.choice([1, 1, 1, 2, 5])
            ]
        ]

    def customer(self, index):
        return {
            "customer_id": f"customer-{index}",
            "customer_unique_id": self.person(),
            "customer_zip_code_prefix": self.mostly("01007", [None, "99999999999"]),
            "customer_city": self.choice(
                ["são joão", " padded ", 'a "b", c\\', "", None]
            ),
            "customer_state": self.mostly("SP", ["rj", None]),
        }

    def product(self, product_id):
        return {
            "product_id": product_id,
            "product_category_name": self.choice(
                ["toys", "Toys", "cables", "unknown", "", None]
            ),
            "product_weight_g": self.choice(
                ["150", " 20 ", "1.5", "99999999999999999999", None]
            ),
            "product_description": self.choice(
                ["two\nlines", 'say "hi",\r\nbye\r', "\\", "\U0001f600" * 3000, None]
            ),
        }

    def event(self, id_suffix):
        event_type = self.choice(
            ["page_view", "product_view", "add_to_cart", "checkout_start"]
        )
        return {
            "event_id": f"event-{id_suffix}",
            "session_id": self.mostly(
                f"session-{self.randrange(180)}", [None, "session-0"]
            ),
            "customer_unique_id": self.person(),
            "event_type": self.mostly(
                event_type, ["search", "PAGE_VIEW", "add_to_cart ", "", None]
            ),
            "product_id": self.product_id(),
            "event_timestamp": self.time_text(),
            "device": self.choice(["mobile", "desktop", None]),
            "location_state": self.mostly("SP", ["RJ", None]),
        }

    def drop(self, file_index):
        header = self.sample([*EVENT_COLUMNS, "campaign"], self.choice([9, 9, 8, 7]))
        lines = [",".join(self.mostly(column, [f'"{column}"']) for column in header)]
        for i in range(self.randrange(8)):
            event = self.event(f"{file_index}-{i}") | {
                "device": self.choice(['"tablet, 10"""', '""', 'a 5" screen'])
            }
            text = ",".join(event.get(column) or "" for column in header)
            lines.append(
                self.mostly(
                    text,
                    [
                        "",
                        " ",
                        text + ",",
                        text.rpartition(",")[0],
                        text + ',"open',
                        '"' + text,
                    ],
                )
            )
        text = self.mostly(
            self.choice(["\n", "\r\n"]).join(lines + [""] * self.randrange(2)),
            [None, ""],
        )
        return {
            "file_name": f"drop-{file_index}.csv",
            "landed_at": self.moment(),
            "csv_text": text,
        }

    def vectors(self, index_column, id_column, ids):
        vectors = [[self.choice([0, 0, 0.25, 0.5, 1]) for _ in range(10)] for _ in ids]
        vectors[1:7] = [
            [0] * 10,
            vectors[0],
            [1] * 9,
            [1] * 9 + [None],
            [1] * 9 + [float("nan")],
            [float("inf")] * 10,
        ]
        indices = self.sample(range(len(ids)), len(ids))
        return [
            {index_column: i, id_column: key, "features": v}
            for i, key, v in zip(indices, ids, vectors)
        ]

    def request(self, request_id):
        body = self.mostly(
            f'{{"user_id": {self.randrange(20)}}}',
            [None, "", '{"user_id": "3"}', '{"user_id": 3'],
        )
        return {
            "request_id": request_id,
            "received_at": self.moment(),
            "request_body": body,
        }

    def run(self, index):
        values = [0.5, 0.5, 0.75, -1.0, 0.0, float("nan"), float("inf"), None]
        metrics = [
            self.mostly(
                {
                    "metric_name": self.choice(["rmse", "auc", "r2", "f1"]),
                    "metric_value": value,
                },
                [None],
            )
            for value in self.choices(values, k=self.randrange(5))
        ]
        return {
            "run_id": f"run-{index}",
            "experiment": self.choice(
                ["recommendations", "Recommendations", "churn_prediction"]
            ),
            "run_status": self.choice(["FINISHED", "FINISHED", "FAILED"]),
            "start_time": datetime(2018, self.randrange(5, 8), 1),
            "run_params": self.choice(
                [
                    None,
                    [],
                    [None],
                    [{"param_name": "rank", "param_value": "10"}] * 2,
                    [{}],
                ]
            ),
            "run_metrics": self.mostly(metrics, [None]),
        }

    def version(self, model_name, model_version):
        run_id = f"run-{self.randrange(60)}"
        entry = {
            "model_name": model_name,
            "model_version": model_version,
            "run_id": run_id,
        }
        return entry | {
            "model_uri": f"runs:/{run_id}/model",
            "registered_at": self.moment(),
        }
