"""Small edge-case tables. All IDs, names and malformed records are synthetic test data."""

import math
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, NUMBER = pa.string(), pa.float64()
RECORD_SCHEMA = pa.schema(
    {"record_id": pa.int64(), "file_name": TEXT, "csv_text": TEXT}
)
EXAMPLE_SCHEMA = pa.schema(
    {"example_id": pa.int64(), "features": pa.list_(NUMBER), "overall": NUMBER}
)
SCHEMAS = {
    "reviews": pa.schema(
        {
            "reviewer_id": TEXT,
            "asin": TEXT,
            "overall": NUMBER,
            "helpful": TEXT,
            "unix_review_time": pa.int64(),
        }
    ),
    "products": pa.schema(
        {
            "asin": TEXT,
            "title": TEXT,
            "brand": TEXT,
            "price": NUMBER,
            "categories": pa.list_(pa.list_(TEXT)),
            "sales_rank": pa.map_(TEXT, pa.int32()),
            "related": pa.map_(TEXT, pa.list_(TEXT)),
        }
    ),
    "products_processed": pa.schema({"asin": TEXT, "title": TEXT, "category": TEXT}),
    "rating_train": EXAMPLE_SCHEMA,
    "rating_test": EXAMPLE_SCHEMA,
    "review_csv": RECORD_SCHEMA,
    "product_csv": RECORD_SCHEMA,
}
REVIEW_HEADER = ",".join(SCHEMAS["reviews"].names)
PRODUCT_HEADER = ",".join(SCHEMAS["products"].names)

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
NAMES = [
    "Tools",
    "tools",
    "Tools ",
    "Boots, Bags",
    "Café",
    "Café",
    "￮",
    "😀",
    " ",
    "",
    None,
]
TITLES = [
    None,
    "",
    " ",
    "unknown",
    "Unknown",
    "Red  Gear ",
    "RED\tgear\nsmall",
    "small red gear",
    "Été é",
]
VOTES = [
    "[0, 0]",
    "[2, 3]",
    "[5, 2]",
    "[007, 999999999]",
    "[1, 1000000000]",
    "[2,3]",
    "[2, 3]\n",
    " [2, 3]",
    "[-1, 3]",
    "[٢, ٣]",
    "[]",
    "",
]
TIMES = [
    0,
    -1,
    1388534399,
    1388534400,
    1514764799,
    1514764800,
    1530000000,
    1530000000000,
    -62135596800,
    -62135596801,
    253402300799,
    253402300800,
    2**63 - 1,
    -(2**63),
    None,
]

MISSING_CELLS = ["", "NA", "None", "#N/A N/A", "nan"]
NUMBER_CELLS = [
    "5",
    "4.",
    ".5",
    "-0",
    "+3.25",
    "1e2",
    "2E-1",
    "007",
    "1e999",
    "1e",
    ".",
    " 4",
    "4 ",
    "4\n",
    "1d",
    "0x10",
    "Infinity",
    "$14.99",
    "7,50",
    "٣",
    "123456789012345678",
    "1234567890123456789",
    "1388534400",
]
TEXT_CELLS = [
    "0042",
    "1e5",
    " NA",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    '"',
    "#x",
    "a,\0b",
    "a\uffffb",
]
CATEGORY_CELLS = [
    "[['Tools', 'Bolts'], ['Sale']]",
    "[['Boots, Bags']]",
    '[["Kids\' Corner"]]',
    r"[['Kids\' Corner']]",
    r'[["say \"hi\" \'you\'"]]',
    r"[['Caf\xe9 ́']]",
    r"[['a\\x41', 'b\\\x41', '\n\r\t']]",
    "[['tab\there']]",
    "[]",
    "[[]]",
    "[['']]",
    "[[], ['Late']]",
    " [ [ 'a' ,\n'b' , ] , ] ",
    "[['a,]', '+1', 'b,}']]",
    "[['😀']]",
    "[['Cut",
    "[['a']]]",
    "[['a']] x",
    "['flat']",
    "[[['deep']]]",
    "[[1]]",
    "[[None]]",
    "[None]",
    "[[u'a']]",
    r"[['\q']]",
    r"[['\x4']]",
    r"[['\/']]",
    r"[['\b']]",
    "[['line\nbreak']]",
    "[,]",
    "[['a',,]]",
    "{}",
]
RANK_CELLS = [
    "{'Tools': 30, 'Sale': 5}",
    "{'z': 9, 'a': 1,}",
    "{}",
    "{'': 7}",
    r"{'Caf\xe9': -3}",
    "{'a': +5}",
    "{'a': -0}",
    "{'a': 2147483647}",
    "{'a': 2147483648}",
    "{'b': 1, 'a': 99999999999999999999}",
    "{'a': 1, 'a': 2}",
    r"{'a': 1, '\x61': 2}",
    "{'a': 1.5}",
    "{'a': '1'}",
    "{'a': 01}",
    "{'a': None}",
    "{1: 1}",
    "{'a': 1",
    "[]",
]
RELATED_CELLS = [
    "{'also_viewed': ['P1', 'P2', 'P2'], 'also_bought': []}",
    "{'also_viewed': ['ZZ',],}",
    "{}",
    "{'x': ['']}",
    "{'x': ['P1'], 'x': ['P2']}",
    "{'x': 'P1'}",
    "{'x': [1]}",
    "{'x': ['P1'], 'y': ['P",
    "{'x': None}",
]
MALFORMED_RECORDS = [
    "a,b",
    '"open,b,c,d,e',
    'a"b,b,c,d,e',
    '"a"x,b,c,d,e',
    "a\nb,b,c,d,e",
    'a,b,c,d,e,"',
    " ",
    '""',
]


def write_tables(folder, files=1, **tables):
    """Append rows (dicts or tuples) to the named Parquet tables in an input directory."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            path = folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(
                pa.Table.from_pylist(row_dicts[file_index::files], schema), path
            )
    return str(folder)


def make_edge_case_tables(seed=7):
    """Generate all seven tables, with skew from a hot key and large groups of duplicate rows."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_asin(num_products=60):
        return pick(
            [
                "P0",
                f"P{rng.randrange(num_products)}",
                f"P{rng.randrange(num_products)}",
                pick([None, "", "p1", "P1 "]),
            ]
        )

    def make_array(make_item, max_size):
        return (
            None
            if rng.random() < 0.15
            else [make_item() for _ in range(rng.randint(0, max_size))]
        )

    def make_map(keys, make_value):
        return (
            None
            if rng.random() < 0.15
            else [(key, make_value()) for key in rng.sample(keys, rng.randint(0, 3))]
        )

    def make_product():
        return (
            make_asin(),
            pick(TITLES),
            pick([None, "", " ", "0042", "42", "Acme", "acme"]),
            pick(
                [
                    pick(NOT_FINITE),
                    pick([0.0, -0.0, -3.5, 19.99]),
                    *[round(rng.uniform(1, 90), 2)] * 2,
                ]
            ),
            make_array(lambda: make_array(lambda: pick(NAMES), 3), 3),
            make_map(
                ["Tools", "Sale", " ", ""],
                lambda: pick([None, rng.randrange(999), 2**31 - 1]),
            ),
            make_map(
                ["also_viewed", "also_bought", "Also_Viewed"],
                lambda: make_array(lambda: pick([make_asin(80), "ZZ"]), 6),
            ),
        )

    def make_review():
        reviewer_id = pick(
            [
                "U0",
                f"U{rng.randrange(90)}",
                f"U{rng.randrange(90)}",
                pick([None, "", "u0"]),
            ]
        )
        return (
            reviewer_id,
            make_asin(70),
            pick([1.0, 2.5, 4.0, 5.0, pick(NOT_FINITE)]),
            pick([*VOTES, None]),
            pick(TIMES),
        )

    def make_examples(count):
        rows = []
        for example_id in range(count):
            features = [rng.uniform(-1, 1) * 10**scale for scale in range(11)] + [0.1]
            label = float(
                min(5, max(1, round(3 + 2 * features[0] + rng.gauss(0, 0.5))))
            )
            invalid_features = pick(
                [
                    None,
                    [],
                    features[:9],
                    [*features, 1.0],
                    [*features[:11], pick(NOT_FINITE)],
                ]
            )
            rows.append(
                (
                    example_id,
                    pick([features] * 9 + [invalid_features]),
                    pick([label] * 9 + [pick(NOT_FINITE)]),
                )
            )
        return rows

    def make_csv_records(header, column_choices, count):
        def make_cell(choices):
            text = pick(MISSING_CELLS) if rng.random() < 0.1 else pick(choices)
            needs_quotes = (
                any(character in text for character in ',"\r\n') or rng.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        padding = ",x" * (len(column_choices) - 5)
        texts = [",".join(map(make_cell, column_choices)) for _ in range(count)]
        texts += [
            header,
            "",
            "," * (len(column_choices) - 1),
            texts[0] + ",",
            texts[1] + "\n",
            *texts[:20],
        ]
        texts += [record + padding for record in MALFORMED_RECORDS]
        rng.shuffle(texts)
        return [
            (record_id, f"part_{record_id * 3 // len(texts)}.csv", text)
            for record_id, text in enumerate(texts)
        ]

    def add_duplicates(rows):
        return rows + [rows[0]] * (len(rows) // 4)

    ids = [f"P{i}" for i in range(40)] + TEXT_CELLS
    product_cells = [
        ids,
        TEXT_CELLS,
        ["0042", "7"],
        NUMBER_CELLS,
        CATEGORY_CELLS,
        RANK_CELLS,
        RELATED_CELLS,
    ]
    return {
        "products": add_duplicates([make_product() for _ in range(240)]),
        "reviews": add_duplicates([make_review() for _ in range(300)]),
        "products_processed": add_duplicates(
            [(make_asin(), pick(TITLES), pick(NAMES)) for _ in range(600)]
        ),
        "rating_train": make_examples(300),
        "rating_test": make_examples(100),
        "review_csv": make_csv_records(
            REVIEW_HEADER, [ids, ids[5:], NUMBER_CELLS, VOTES, NUMBER_CELLS], 400
        ),
        "product_csv": make_csv_records(PRODUCT_HEADER, product_cells, 400),
    }
