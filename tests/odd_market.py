"""Small input tables covering edge cases. All data, including the malformed rows, is synthetic."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from wattsite.sources.tables import SCHEMAS

# Covers two year ends and both daylight saving time (DST) transitions.
DATES = [date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 1)]
DATES += [date(2025, 3, 9), date(2025, 11, 2), date(2025, 12, 31)]
PLANT_NAMES = [
    "ALPHA",
    "alpha",
    "ALPHA ",
    'B,"2".KV',
    "ÑU",
    "Ａ",
    "\U0001f50b",
    "settlement_point",
    "two\nlines",
    "",
]
BAD_PRICES = [
    None,
    "",
    "n/a",
    "NaN",
    "-Infinity",
    "1e999",
    "12.5d",
    "0x1p3",
    "1,204.50",
    "١٢",
    'held: "why",\r\nsee',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "<html>resting</html>",
    '{"data":[{"a":1}]',
    '{"data":[{"a":1}]} trailing',
    '{"data":[{"a":1}]},{"data":[{"a":2}]}',
    '{"data":[{"a":1}]}]',
    "{'data':[{'a':1}]}",
    '{"data":[{"a":NaN}]}',
    '{"data":[{"a":01}]}',
    '{"data":[{"a":"line\nbreak"}]}',
    '[{"data":[{"a":1}]}]',
    '"{\\"data\\":[[1]]}"',
    '{"data":[]}',
    '{"data":[1,{"a":1}]}',
    '{"data":"[[1]]"}',
    '{"data":{"a":[1]}}',
    '{"Data":[[1]]}',
    '{"data":[null,[1]],"_embedded":[[1]]}',
    ' \n{"data" : [ {"a":1} , {"b":2.5e1,"a":null}, 7, null, [1], "{\\"a\\":3}" ] }\t',
    '{"data":[{"a":1,"a":"1","A":true,"":false,"n":{"x":[1,"y"]},"l":[],"e":"\\u00e9\\"\\\\\\n","~":"~"}]}',
    '{"data":[{"a":1,"a":null,"big":123456789012345678901234567890,"t":"true","z":-0.0}]}',
    '{"data":[[9]],"data":[[1,"2"],[3],[4,5,6],{"0":7},"[8]"]}',
    '{"data":[{}]}',
    '{"data":[[]]}',
    '{"fields":[{"name":"a"},{"label":"x"},{"name":""},{"name":5},"c",{"name":"b"}],"data":[[1,2]]}',
    '{"fields":[{"name":"a"},{"name":"a"}],"data":[[1,2],[3,null]]}',
    '{"fields":[{"name":"a"}],"data":[[1,2]]}',
    '{"fields":{"name":"a"},"data":[[1]]}',
    '{"data":[],"_embedded":{"z":[],"tags":["x"],"text":"[[0]]","m":[{"a":1}],"b":[{"a":2}]}}',
    '{"fields":[{"name":"a"}],"_embedded":{"r":[[1]]}}',
    '{"data":[{"SPP":1,"Timestamp":"2025-01-01 00:00:00"},{"spp":2,"SPP":3,"settlement_point":"X"}]}',
    '{"data":[{"price":1,"settlementPoint":"X"}]}',
    '{"data":[{"date":"2025-01-01","settlementPoint":"X"}]}',
    '{"data":[{"date":"2025-01-01","price":4," settlementPoint":"X"}]}',
    """{"fields":[{"name":"DATE"},{"name":"hour"},{"name":"settlement_point"},{"name":"spp"},{"name":"Price"}],"data":[
        ["2025-03-09",2,"X",0,1.5],["2025-03-09",2.0,"X",0," 2e1 "],["2025-03-09",2.5,"X",0,1],
        ["2025-03-09","2","X",0,1],["2025-02-30",2,"X",0,1],["2025-3-9",2,"X",0,1],["2025-03-09",-1,"X",0,1e-7],
        ["2025-03-09",2,7,0,1],["2025-03-09",2,"X",0,true],["2025-03-09",2,"X",0,1e999],["2025-03-09",2,"X",0,"1d"],
        ["2025-03-09",null,"X",0,1],["2025-03-09",2,"X",0],["2025-03-09",2,"X",0,[1]]]}""",
    """{"data":[{"timestamp":"2025-03-09T02:30:00","date":"2020-01-01","settlementPoint":"X","price":1},
        {"date":"2020-01-01","settlementPoint":"X","price":1},
        {"timestamp":"2025-03-09T24:00:00","settlementPoint":"X","price":1},
        {"timestamp":"2025-03-09 02:30:00Z","settlementPoint":"X","price":1}]}""",
]


def write_tables(data_dir, **overrides):
    """Write all input tables to ``data_dir``. Keyword arguments override the rows of individual tables."""
    row_factories = {
        "price_reports": make_report_rows,
        "report_payloads": make_payload_rows,
        "price_feed": make_feed_messages,
        "point_lists": point_lists,
        "run_options": run_options,
    }
    for name, make_rows in row_factories.items():
        write_table(
            f"{data_dir}/{name}.parquet",
            name,
            overrides[name] if name in overrides else make_rows(),
        )
    return str(data_dir)


def write_table(path, name, rows):
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    ]
    schema = pa.schema(fields)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _make_interval_prices(rng, interval):
    """Generate a price for each regular settlement point in one interval."""
    hub_price = 30 + 35 * math.sin(interval / 15) + rng.gauss(0, 4)
    congestion = rng.gauss(0, 6)
    prices = {
        "HB_NORTH": hub_price,
        "HB_WEST": hub_price + rng.gauss(0, 2),
        "LZ_WEST": hub_price + congestion,
    }
    for i, plant in enumerate(PLANT_NAMES):
        spike = (
            rng.choice([500, 700, 1000, 2400])
            if (interval + 9 * i) % 131 < i % 5
            else None
        )
        prices[plant] = spike or hub_price * (1 + i / 9) + congestion * (
            i % 3 - 1
        ) + rng.gauss(0, 5)
    return prices | {
        "TWIN": prices["ÑU"],
        "MIRROR": hub_price,
        "OFFSET": round(hub_price, 2) + 100,
        "FLAT": 21.1,
    }


def make_report_rows():
    rng = random.Random(1)
    rows = []
    for day_index, day in enumerate(DATES):
        ingested_at = datetime.combine(day, time(6)) + timedelta(days=1)
        for interval in range(96):
            interval_key = (day, interval // 4 + 1, interval % 4 + 1)
            for point, price in _make_interval_prices(
                rng, day_index * 96 + interval
            ).items():
                if rng.random() < 0.03 or (
                    point == "alpha" and day_index in (1, 2) and interval % 40
                ):
                    continue
                point_type = {"HB": "HUB", "LZ": "LZ"}.get(
                    point[:2], "rn" if point == "FLAT" else "RN"
                )
                delay = timedelta(
                    days=400 if point == "ALPHA" and interval % 7 == 0 else 0
                )
                rows.append(
                    (
                        ingested_at + delay,
                        *interval_key,
                        point,
                        point_type,
                        f"{price:.2f}",
                        False,
                    )
                )
                n_revisions = {"LZ_WEST": 4, "HB_NORTH": 3 * (day_index == 2)}.get(
                    point, 0
                )
                for revision in range(1, n_revisions + 1):
                    price_text = (
                        f" {price + revision // 2:.2e}\t"
                        if revision > 1
                        else f"{price:.2f}"
                    )
                    flag = rng.choice([None, False, True])
                    reingested_at = ingested_at + timedelta(days=revision // 2 * 90)
                    rows.append(
                        (
                            reingested_at,
                            *interval_key,
                            point,
                            rng.choice([point_type, None]),
                            price_text,
                            flag,
                        )
                    )
    ingested_at = datetime(2025, 6, 1)
    rows += [
        (
            ingested_at,
            date(2025, 5, 5),
            1 + n // 4,
            1 + n % 4,
            "ISLAND",
            "RN",
            str(n * n),
            False,
        )
        for n in range(20)
    ]
    rows += [
        (ingested_at, DATES[0], hour, 1, "SHORT", "RN", "-0.00", False)
        for hour in (0, 1, 2, 25, -3)
    ]
    rows += [
        (ingested_at, DATES[2], 5, 1, point, "RN", text, False)
        for text in BAD_PRICES
        for point in ("UNPRICED", "ÑU")
    ]
    valid_row = (DATES[2], 5, 2, "ALPHA", "RN", "+.5E1", False)
    rows += [
        (ingested_at, *valid_row[:i], None, *valid_row[i + 1 :])
        for i in range(len(valid_row))
    ]
    rng.shuffle(rows)
    return [(row_id * 7 - 500, *row) for row_id, row in enumerate(rows)]


def make_payload_rows():
    rng = random.Random(2)
    interval_prices = [_make_interval_prices(rng, interval) for interval in range(96)]
    field_names = [
        "deliveryDate",
        "deliveryHour",
        "deliveryInterval",
        "settlementPoint",
        "settlementPointPrice",
    ]
    payloads = list(EDGE_CASE_PAYLOADS)
    for i, point in enumerate(interval_prices[0]):
        records = [
            ["2024-12-31", 1 + n // 4, 1 + n % 4, point, round(prices[point], 2)]
            for n, prices in enumerate(interval_prices)
        ]
        records = [dict(zip(field_names, row)) for row in records] if i % 2 else records
        envelope = (
            {"data": records}
            if i % 3
            else {"_embedded": {"notes": [], "rows": records}}
        )
        payloads.append(
            json.dumps(
                {"fields": [{"name": name} for name in field_names], **envelope},
                ensure_ascii=i % 2,
            )
        )
    rows = [
        (3 * n, datetime(2025, 1, 1 + n % 3), None if n % 2 else "X", payload)
        for n, payload in enumerate(payloads)
    ]
    return rows + rows[::5] + rows[-1:] * 3


def make_feed_messages():
    rng = random.Random(3)
    rows = []
    for interval in [*range(130), 400, 401, *range(700, 760)]:
        ts = datetime(2025, 3, 8, 18, 0, 19) + timedelta(minutes=5 * interval)
        prices = _make_interval_prices(rng, interval) | {
            "HIGH": 499 if interval in (20, 60) else 600 + interval
        }
        for point, price in prices.items():
            for correction in range(rng.choices([0, 1, 2], [3, 94, 3])[0]):
                rows.append(
                    (
                        ts,
                        ts.isoformat(rng.choice(" T")),
                        point,
                        round(price, 2) + correction,
                    )
                )
    ts = datetime(2025, 3, 9)
    malformed_timestamps = [
        None,
        "",
        "pending",
        "2025-02-30 10:05:00",
        "2025-03-09T25:10:00",
        "2025-03-09t01:00:00",
        "2025-03-09",
    ]
    malformed_timestamps += [
        " 2025-03-09 01:00:00",
        "2025-03-09 01:00:00\n",
        "2025-03-09 01:00:00.5",
        "2025-03-09 01:00:60",
    ]
    rows += [(ts, text, "ALPHA", 1.0) for text in malformed_timestamps]
    rows += [
        (ts, str(ts), "ALPHA", price) for price in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [(ts, str(ts), None, 1.0)]
    rng.shuffle(rows)
    messages = [(i * 3, *row) for i, row in enumerate(rows)]
    return messages + messages[::9]


def point_lists():
    point_lists = {
        "candidates": [
            "# to study",
            "\tALPHA \r",
            "",
            None,
            " ÑU　",
            "alpha",
            "ALPHA",
            "UNKNOWN # kept",
            "TWIN",
        ],
        "blank": ["  # nothing yet", " "],
        "all": ["HB_NORTH", "FLAT", "MIRROR", "OFFSET", "ISLAND", "UNPRICED", "Ａ"],
        "one_zone": ["LZ_WEST"],
    }
    lines = [(name, text) for name, texts in point_lists.items() for text in texts]
    return [(i * 5, *line) for i, line in enumerate(lines)][::-1]


def run_options():
    def make_run(start=DATES[0], end=DATES[-1], **options):
        option_names = "hub list_name model_name reg_alpha l1_ratio risk_alpha corr_lambda top_m hurdle".split()
        return (start, end, *map(options.get, option_names))

    runs = [
        make_run(),
        make_run(list_name="blank", corr_lambda=-40.0, top_m=6),
        make_run(model_name="elasticnet", reg_alpha=0.3, l1_ratio=0.7, hurdle=0.0),
        make_run(
            DATES[2],
            hub="HB_WEST",
            list_name="candidates",
            risk_alpha=3.0,
            corr_lambda=80.0,
        ),
        make_run(hub="hb_north"),
        make_run(DATES[3], list_name="one_zone"),
        make_run(date(2030, 1, 1), date(2030, 1, 2)),
        make_run(top_m=2),
        make_run(top_m=0),
        make_run(top_m=-1),
        make_run(model_name="Ridge"),
        make_run(list_name="absent"),
        make_run(DATES[1], DATES[0]),
        make_run(hurdle=math.nan),
        make_run(reg_alpha=0.0),
        make_run(l1_ratio=1.5),
    ]
    return [(100 - i, *options) for i, options in enumerate(runs)]
