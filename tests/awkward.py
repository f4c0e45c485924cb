"""Inject skewed keys, nulls, duplicates and malformed text into the small tables. All malformed text is synthetic."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from gridlift.sources.schemas import TABLE_SCHEMAS

NON_NULL_COLUMNS = {
    "daily_tracking": {"tracking_id"},
    "games": {"search_name_id"},
    "tracking_csv_lines": {"file_name", "line_text"},
    "position_history": {"brand", "game", "play_date", "turnover"},
    "model_leaves": {"tree_no", "leaf_value", "tests"},
}
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "NA",
        "???",
        "a",
        "of",
        "A B",
        "é",
        "😀😀",
        "éclair",
        "Éclair",
        "snake_case name",
        "\\N",
    ),
    *('say "hi", twice', "it's", "back\\slash\\", "two\nlines", "cr\r\nlf", "lone\rcr"),
    *(" padded ", "#hash", "${x} %s {0}"),
]
EDGE_CASE_DATES = [
    *(
        "",
        "31/02/2022",
        "12/31/2021",
        "2021-13-01",
        "2021-1-5",
        "1/1/022",
        "01/12/21\n",
        "\t01/12/21",
        "0000-01-01",
    ),
    *("29/2/24", "  1/1/22 ", "1/12/2021 10:00", "٠١/١٢/٢٠٢١"),
]
VALID_LINE_FIELDS = "7,8,01/02/2022,1,2,3,4,5,6,7,8,1,0.5,0.25,1.5".split(",")
EDGE_CASE_FIELDS = [
    *(
        (0, text)
        for text in ("+7", "-7.0", "7.00", "7.", "9223372036854775808", "1e3", "na")
    ),
    *((1, text) for text in (" 7 ", '" 7 "', ' "7" ', '"')),
    *((8, text) for text in ("2147483648", "-2147483648", '"NA"', '"1,5"', '"a""b"')),
    *(
        (14, text)
        for text in (
            ".5",
            "5.",
            "1e999",
            "-1E-3",
            "Infinity",
            "1d",
            "0x10",
            "1,5",
            "",
            "N/A",
            '"open',
        )
    ),
    *((2, text) for text in ("30/02/2022", "2022-02-03", "NULL", "3/2/22", "soon")),
]


def _make_condition(feature, low=None, high=None, if_null=False):
    return {"feature": feature, "low": low, "high": high, "if_null": if_null}


EDGE_CASE_LEAVES = [
    [
        _make_condition("no_such_feature", 1.0, if_null=True),
        _make_condition("grid_row", high=3.0),
    ],
    [_make_condition("no_such_feature", 1.0)],
    [
        _make_condition("reels", 5.0, if_null=None),
        _make_condition("reels", high=6.0, if_null=True),
    ],
    [_make_condition("rtp_low")],
    [
        _make_condition(name, 0.0, if_null=True)
        for name in ("reels", "min_bet", "max_bet", "pay_lines", "free_game")
    ]
    + [
        _make_condition("grid_row", high=9.0),
        _make_condition("grid_col", high=9.0),
        _make_condition("volatility", 3.0),
        _make_condition("rtp_high", 95.0),
    ],
]


def _inject_edge_cases(table, rows, rng):
    def sample_rows(fraction):
        return rng.sample(rows, max(1, int(fraction * len(rows))))

    def inject_values(column, values):
        for row, value in zip(
            rng.sample(rows, min(len(rows) // 2, len(values))), values
        ):
            row[column] = value

    if table == "daily_tracking":
        for row in sample_rows(1 / 3):
            row["search_string_id"] = rows[1]["search_string_id"]
        inject_values("track_date", EDGE_CASE_DATES)
    elif table == "performance_daily":
        inject_values("begin_time", EDGE_CASE_DATES)
    elif table == "games":
        for column in ("search_name", "game", "brand", "display_name"):
            inject_values(column, EDGE_CASE_NAMES)
    elif table == "game_themes":
        for row in sample_rows(1 / 3):
            row["game_id"] = rows[0]["game_id"]
        inject_values("theme", EDGE_CASE_NAMES)
    elif table == "performance_metadata":
        rows += [
            {**rng.choice(rows), "game_group_name": name} for name in EDGE_CASE_NAMES
        ]
        rows += [
            {**row, "game_provider_name": name}
            for row, name in zip(rows, EDGE_CASE_NAMES[:8])
        ]
    elif table == "position_history":
        for row in sample_rows(1 / 3):
            row["game"] = rows[0]["game"]
        for column in ("themes", "page_name", "game_type"):
            inject_values(column, EDGE_CASE_NAMES)
        inject_values("turnover", [0.0, -5.0, 50.0, 5000.0, 35000.0, 1e-9])
        inject_values(
            "play_date", [datetime.date(2019, 12, 31), datetime.date(2024, 2, 29)]
        )
        inject_values("grid_row", [0, 40, -1])
        for row in rows:
            row["active"] = 1
    elif table == "tracking_csv_lines":
        lines = [
            ",".join(
                [*VALID_LINE_FIELDS[:index], text, *VALID_LINE_FIELDS[index + 1 :]]
            )
            for index, text in EDGE_CASE_FIELDS
        ]
        lines += ["", " ", "," * 14, "tracking_id", '"tracking_id"' + "," * 14]
        rows += [
            {"line_no": 0, "file_name": f"odd_{n % 9}.csv", "line_text": line}
            for n, line in enumerate(lines)
        ]
    elif table == "model_leaves":
        rows += [
            {"leaf_id": 0, "tree_no": 99, "leaf_value": 500.0 * n, "tests": conditions}
            for n, conditions in enumerate(EDGE_CASE_LEAVES, 1)
        ]


def write_edge_case_tables(source_dir, target_dir):
    for table in TABLE_SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        rows, (key_column, *value_columns), rng = (
            source_table.to_pylist(),
            source_table.column_names,
            random.Random(table),
        )
        _inject_edge_cases(table, rows, rng)
        for row in rows:
            nullable_columns = (
                name
                for name in value_columns
                if name not in NON_NULL_COLUMNS.get(table, ())
            )
            row.update((name, None) for name in nullable_columns if rng.random() < 0.04)
        if table not in ("partner_brands", "model_leaves"):
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        if table not in ("partner_brands", "performance_metadata"):
            seen_keys = set()
            for index, row in enumerate(rows):
                row[key_column] = (
                    10**12 + index if row[key_column] in seen_keys else row[key_column]
                )
                seen_keys.add(row[key_column])
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target_dir}/{table}.parquet",
        )
