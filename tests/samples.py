"""Input tables for the tests. All countries, codes, names and amounts are synthetic."""

import random
from datetime import datetime, timedelta, timezone

NAN = float("nan")
NEW_YEAR = datetime(2022, 1, 1, tzinfo=timezone.utc)

WORKED_EXAMPLE = {
    "product_correlation": [
        (
            "00111",
            "00112",
            "010290",
        ),  # SITC1 -> SITC2 selects the smaller SITC2 code instead
        (
            "00111",
            "00111",
            "010210",
        ),  # selected for SITC1 -> SITC2, but not for SITC2 -> HS92
        (
            "00119",
            "00111",
            "010111",
        ),  # so SITC1 00111 maps to an HS92 code not on its own rows
        ("68212", "68212", None),
        ("68212", "68212", "740311"),
        ("93100", "93100", None),
    ],
    "trade_hs92": [
        (6, "export", 1990, "chl", "arg", "010111", 60.0),
        (6, "export", 1990, "chl", "arg", "010119", 40.0),
        (6, "re-export", 1990, "chl", "arg", "010111", 20.0),
        (6, "import", 1990, "chl", "arg", "010111", 30.0),
        (
            6,
            "re-import",
            1990,
            "chl",
            "arg",
            "010111",
            45.0,
        ),  # exceeds the matching import
        (6, "import", 1990, "chl", "per", "740311", 25.0),
        (6, "re-export", 1990, "chl", "bol", "740311", 15.0),  # no matching export
        (6, "export", 1990, "chl", "bra", "740311", None),
        (6, "export", 1990, "chl", "wld", "010111", 999.0),
        (6, "export", 1990, "chl", None, "010111", 999.0),
        (4, "export", 1990, "chl", "arg", "0101", 999.0),
        (6, "export", 1990, "arg", "chl", "010111", 3.0),
        (6, "export", 1990, "chl", "per", "010111", 2.0),
    ],
    "trade_sitc2": [
        (5, "export", 1990, "chl", "arg", "00111", 90.0),
        (
            5,
            "export",
            1990,
            "chl",
            "per",
            "93100",
            7.0,
        ),  # maps only to a null HS92 code
        (5, "export", 1970, "chl", "arg", "00111", 999.0),  # before SITC2 existed
        (5, "import", 1990, "arg", "chl", "00112", 8.0),
    ],
    "trade_sitc1": [
        (5, "export", 1990, "chl", "arg", "00111", 70.0),
        (
            5,
            "export",
            1990,
            "chl",
            "arg",
            "00119",
            50.0,
        ),  # gives SITC1 the largest source total
        (
            5,
            "export",
            1970,
            "chl",
            "arg",
            "55555",
            5.0,
        ),  # code missing from the correlation table
        (5, "export", 1970, "chl", "arg", "00111", 11.0),
    ],
    "product_codes": [
        ("H0", "01", "Live animals"),
        ("H0", "0101", "Live equines"),
        ("H0", "010111", "Breeding horses"),
        ("H0", "0102", "Live bovines"),
        ("H0", "7403", "Refined copper"),
        ("H1", "0101", "Other revision"),
    ],
    "hs_product_names": [
        ("0101", "Horses", "07", "Animals"),
        ("010111", "Purebred horses", "07", "Animals"),
        ("7403", "Copper", "02", "Metals"),
    ],
    "countries": [("arg", "Argovia", "South"), ("chl", "Chéland, Republic of", None)],
}


# Deliberately malformed partition directory names, each with the column that must fail validation.
RAW_PARTITION_KEYS = [
    (("aggregate_level=6", "trade_flow=export", "year=1990", "reporter_iso=aaa"), None),
    (("0", "re-import", "0999", "bbb"), None),
    (("a=a=4", "x\n=import", "y" * 2000 + "=2020", "=ccc"), None),
    (("aggregate_level=7", "Export", "19x4", "AAA"), "aggregate_level"),
    ((None, "export", "1990", "aaa"), "aggregate_level"),
    (("6", "trade_flow=", "1990", "aaa"), "trade_flow"),
    (("6", "exports", "1990", "aaa"), "trade_flow"),
    (("6", "export", "year=1990\n", "aaa"), "year"),
    (("6", "export", "１９９０", "aaa"), "year"),
    (("6", "export", "2003.0", "aaa"), "year"),
    (("6", "export", "9" * 30, "aaa"), "year"),
    (("6", "export", "1990", " aaa"), "reporter_iso"),
    (
        ("6", "export", "1990", "reporter_iso=__HIVE_DEFAULT_PARTITION__"),
        "reporter_iso",
    ),
]


def make_revision(revision_id, record_key, value, minute, withdrawn=False, delay=0):
    """Build a revision issued `minute` minutes after NEW_YEAR and received `delay` minutes later."""
    event_time = NEW_YEAR + timedelta(minutes=minute)
    return (
        revision_id,
        *record_key,
        value,
        withdrawn,
        event_time,
        event_time + timedelta(minutes=delay),
    )


def generate_dirty_tables(seed=7):
    """Generate tables with ties, duplicates, nulls, NaN, negatives, and blank or non-ASCII text."""
    rng = random.Random(seed)

    def sample_value(typical, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.15 else typical)

    codes = {
        "hs92": (
            ["010111", "010119", "010290", "740311", "270900"],
            ["999999", "01", "é𝟘101"],
        ),
        "sitc2": (["00111", "00112", "68212", "33300"], ["93100", "55555", "111"]),
        "sitc1": (["00111", "00119", "68212", "33101"], ["93100", "55555", " 0111"]),
    }
    years = [1961, 1962, 1975, 1976, 1987, 1988, 1999, 2000, *range(2008, 2022)]
    reporters = (
        40 * ["aaa"] + 30 * ["bbb"] + 20 * ["ccc"] + 3 * ["ddd"] + ["007", "a/b =%", ""]
    )

    def generate_raw_row(source):
        typical, edge_cases = codes[source]
        code = sample_value(typical, [*edge_cases, None, ""])
        level = sample_value([6 if source == "hs92" else 5], [4, 4, 0, 5, 6])
        return (
            level,
            sample_value(
                ["export", "export", "import"], ["re-export", "re-import", "Export"]
            ),
            rng.choice(years),
            rng.choice(reporters),
            sample_value(
                ["aaa", "bbb", "ccc", "eee"],
                ["wld", "wld", "WLD", None, "", " aaa", "ddd"],
            ),
            code[:4] if code and level == 4 else code,
            sample_value(
                [10.0, 20.0, float(rng.randrange(1, 90))], [None, NAN, 0.0, -35.0, 1e7]
            ),
        )

    tables = {
        f"trade_{source}": [generate_raw_row(source) for _ in range(1100)]
        for source in codes
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=60)

    record_keys = [
        (source, *row[:-1])
        for source in codes
        for row in [
            *tables[f"trade_{source}"][:150],
            *(generate_raw_row(source) for _ in range(60)),
        ]
        if row[2] in (1976, 2015, 2019, 2021)
    ]
    record_keys.append(("unknown", *record_keys[0][1:]))
    revisions = [
        make_revision(
            revision_id,
            rng.choice(record_keys),
            sample_value([5.0, 500.0], [None, NAN, -8.0]),
            minute=10 * rng.randrange(300),
            withdrawn=rng.random() < 0.3,
            delay=rng.choice([0, 60, 61, 50_000]),
        )
        for revision_id in range(400)
    ]
    revisions += rng.choices(revisions, k=30)
    rng.shuffle(revisions)

    extra_lookup_rows = {
        "product_correlation": [
            ("33101", "33300", "270900"),
            ("33101", "33300", "270900"),
            ("33101", "33300", "740319"),
            ("77777", None, "880000"),
            (None, "00112", "010119"),
            (None, None, "12:34"),
            (None, None, None),
        ],
        "product_codes": [
            ("H0", "0101", " Equines, padded"),
            ("H0", "2709", None),
            ("H0", "27", "Fuels ￿"),
            ("H0", "27", "Fuels \U0001f6e2"),
            ("H0", "é𝟘10", "Four characters, eight bytes"),
            ("h0", "8800", "Wrong case"),
            ("H0", None, "No code"),
            ("H0", None, "No code"),
            (None, "8800", "No classification"),
        ],
        "hs_product_names": [
            ("0101", None, None, "No community"),
            ("0101", "Ponies", "07", None),
            ("2709", "Crude", "11", "Minerals"),
            ("2709", "Oil", "05", "Energy"),
            ("8800", "Not a listed heading", "09", "Vehicles"),
            (None, "No code", "01", "Nothing"),
        ],
        "countries": [
            ("aaa", "Aland", "North"),
            ("bbb", "Bland", "North"),
            ("ccc", None, None),
            ("ddd", "Dland", "South"),
            ("eee", "Eland", "South"),
            ("wld", "World", None),
        ],
    }
    lookups = {
        name: WORKED_EXAMPLE[name] + rows for name, rows in extra_lookup_rows.items()
    }
    payloads = 2 * [("bbb", "010111", 5.0)] + [(None, None, NAN), ("a=b", "", None)]
    landing_rows = [
        (*keys, *payload) for keys, _ in RAW_PARTITION_KEYS for payload in payloads
    ]
    return {
        **tables,
        **lookups,
        "trade_revisions": revisions,
        "hs92_landing": landing_rows,
    }
