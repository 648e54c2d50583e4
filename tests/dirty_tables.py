"""Small landing tables in which almost every row has a data quality issue.

All values are synthetic, and any corruption is intentional. IDs are sampled from small pools so that
duplicate keys, ties, nodes with multiple parents and cycles are common.
"""

import random
from datetime import datetime, timedelta

EQUIPMENT = [f"{number:03}" for number in range(70)]
MATERIALS = [f"M{number}" for number in range(14)]
BOMS = [str(number) for number in range(1, 25)]
COUNTERS = [
    "1",
    "01",
    "2",
    "9",
    "10",
    " 3",
    "3 ",
    "2.5",
    "1e1",
    "-1",
    "",
    "x",
    "\t4",
    None,
    "9" * 38,
]
DATES = [
    "20210105",
    "20220228",
    "20220301",
    "20220630",
    "20220701",
    "20230615",
    "15000228",
    "99991231",
]
BAD_DATES = [
    "00000000",
    "20220231",
    "15000229",
    "2022063",
    "2022-6-3",
    " 20220630",
    "",
    None,
]
WORDS = [
    "Pump",
    "In/Out",
    "",
    " ",
    None,
    "Ölkühler",
    "部品",
    "😀 seal",
    "～ seal",
    "a\tb",
]
ROOT_TEXTS = ["Spare Part Products A"] * 6 + [
    "Spare Part Products Eiffel",
    "Spare Part Products Error",
    "Spare Part Products B/wrong",
    "spare part products",
    None,
]

# Timestamps around the load cutoffs and inside the daylight saving time gap of the test time zone.
TIMESTAMPS = [
    datetime(2021, 6, 1),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2023, 1, 1),
    datetime(2023, 6, 1),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(hours=1),
    timedelta(hours=-1),
    timedelta(days=9),
]


def generate_dirty_tables(seed):
    """Generate rows for every landing table, deterministically for a given seed."""
    rng = random.Random(seed)

    def random_rows(count, **pools):
        return [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]

    def weighted_pool(common_value, *rare_values):
        return [common_value] * 6 * len(rare_values) + list(rare_values)

    load_times = [
        timestamp + offset for timestamp in TIMESTAMPS for offset in TIME_OFFSETS
    ]
    materials = MATERIALS * 2 + ["", " ", None]
    prices = ["0", "-1.50", "2.00", "19.99", "999999999.99", None]
    condition_ids = [f"K{number}" for number in range(30)]
    object_ids = [f"O{number}" for number in range(25)]
    node_ids = [str(number) for number in range(1, 10)] * 2 + ["", " ", None]

    # Six roots; other nodes get a recent predecessor as parent to make the trees deep. A few edges are arbitrary.
    versions = [
        dict(equnr=equnr, hequi=rng.choice(["", " ", None])) for equnr in EQUIPMENT[:6]
    ]
    versions += [
        dict(equnr=EQUIPMENT[i], hequi=rng.choice(EQUIPMENT[i - 6 : i - 3]))
        for i in range(6, 64)
    ]
    versions += [
        dict(equnr=EQUIPMENT[i], hequi=rng.choice(EQUIPMENT[64:]))
        for i in range(64, 70)
    ]
    versions += random_rows(
        6, equnr=EQUIPMENT, hequi=EQUIPMENT + ["001 ", "\t", "unknown"] * 5
    )
    versions += random_rows(
        120,
        equnr=EQUIPMENT,
        hequi=EQUIPMENT + ["", " ", None] * 8,
        datbi=DATES[:-1] + BAD_DATES[:3],
        eqlfn=weighted_pool("001", "1", None),
        iwerk=["1100", "2800", "9", None],
    )
    for version in versions:
        version.update(
            iloan=rng.choice([*"abcdefghijkl", "", None]),
            loaded_at=rng.choice(load_times),
        )

    lines = random_rows(
        500,
        stlnr=BOMS + BOMS[:1] * 10,
        stlty=weighted_pool("E", "M", " ", None),
        stlkn=node_ids,
        stpoz=COUNTERS,
        idnrk=materials,
        menge=["1", "2.5", "0", "-3", "9999999999.999", None],
        datuv=DATES * 3 + BAD_DATES,
        erskz=["X", "", " ", "\t", None],
        clszu=["1", "2", "11", "", None],
        potx1=["", "two\nlines", None],
        postp=weighted_pool("L", "T", None),
        loaded_at=load_times,
    )
    # Materials that occur only in superseded versions.
    lines += random_rows(
        40,
        stlnr=BOMS[4:7],
        stlkn=node_ids[:3],
        stpoz=["0", "-2", "-3"],
        idnrk=[f"R{n}" for n in range(20)],
    )
    status = random_rows(
        700,
        stlnr=BOMS,
        stlty=weighted_pool("E", "M", None),
        stlal=weighted_pool("01", "1", "02", None),
        stlkn=node_ids,
        stasz=COUNTERS,
        lkenz=weighted_pool("", " ", "X", "\t", None),
        loaded_at=load_times,
    )
    for source_bom in BOMS[:4] * 3:
        copied_bom = f"{source_bom}{rng.randrange(100, 1000)}"
        lines += [
            {**line, "stlnr": copied_bom}
            for line in lines
            if line["stlnr"] == source_bom
        ]
        status += [
            {**row, "stlnr": copied_bom}
            for row in status
            if row["stlnr"] == source_bom and rng.random() < 0.95
        ]

    reports = []
    for country in ["A", "a", "A ", "", None, *(f"C{number}" for number in range(25))]:
        country_fields = random_rows(
            1,
            lmic=["Yes", "No", None],
            population=weighted_pool(1_000_000, 125_000, 0, None),
            throughput=weighted_pool(200.0, 100.0, 0.0, -5.0, None),
        )[0]
        slope = rng.choice([0, 0.5, 1, 2, -1])
        for year in rng.sample(range(2010, 2025), rng.choice([1, 2, 3, 8, 12])):
            count = int(4 + slope * (year - 2015)) + rng.choice([0, 0, 0, 1])
            report_fields = random_rows(
                1,
                hospitals=weighted_pool(count, None),
                report_year=weighted_pool(year, None),
                ropu=["N", "S", None],
            )[0]
            reports.append(
                dict(
                    country=country,
                    loaded_at=rng.choice(load_times),
                    **country_fields,
                    **report_fields,
                )
            )
    for report in rng.sample(reports, 25):
        reports.append(
            {**report, **random_rows(1, hospitals=[7, None], loaded_at=load_times)[0]}
        )
    reports += [{**report, "lmic": "Changed"} for report in rng.sample(reports, 3)]

    tables = {
        "hospital_years": reports,
        "equipment_versions": versions,
        "equipment": [
            dict(equnr=equnr, typbz="SGT- 800 B")
            for equnr in EQUIPMENT
            if equnr != "040"
        ]
        + random_rows(
            40,
            equnr=EQUIPMENT,
            typbz=["SGT", " SGT-1", "sgt", "", " ", None],
            eqtyp=["", "D", "m", None],
        ),
        "object_texts": [
            dict(objkey=equnr, tabname="EQKT", txt=rng.choice(ROOT_TEXTS))
            for equnr in EQUIPMENT[:6]
        ]
        + random_rows(
            45,
            objkey=EQUIPMENT,
            tabname=["EQKT"],
            spras=["E", "E", "e", "D"],
            txt=WORDS,
        )
        + random_rows(
            30,
            objkey=MATERIALS + [""],
            tabname=["MAKT"],
            spras=["E", "E", "e", "D"],
            txt=WORDS,
        ),
        "site_records": random_rows(
            12,
            tabname=["ILOA"],
            iloan=[*"abcdefg", "", None],
            adrnr=[*"1234", "", " ", None],
        )
        + random_rows(
            9,
            tabname=["ADRC"],
            addrnumber=[*"123", "", None],
            country=["SE", "se", "NO", None],
            city1=WORDS,
        ),
        "country_texts": random_rows(
            6, land1=["SE", "NO"], spras=["E", "D"], landx=["Here", "", None]
        ),
        "bom_links": random_rows(
            150,
            equnr=EQUIPMENT + ["unknown"],
            stlnr=BOMS,
            stlan=["4", "04", " 4", "3.5", "4.5", "40e-1", "M", None],
        ),
        "bom_lines": lines,
        "bom_line_archive": [
            {key: line.get(key) for key in ("stlty", "stlkn", "stpoz", "idnrk")}
            | dict(archive_id=number, stlnr=f"closed {number % 5}")
            | (dict(idnrk=f"old {number % 9}") if number % 4 else {})
            for number, line in enumerate(lines)
        ],
        "bom_status": status,
        "price_records": random_rows(
            120,
            knumh=condition_ids,
            tabname=["A909"],
            matnr=materials,
            kschl=weighted_pool("PR00", "ZZ", None),
            vkorg=weighted_pool("1100", "2800", None),
            datab=DATES * 3 + BAD_DATES,
            datbi=DATES * 3 + BAD_DATES + ["99991231"] * 4,
        )
        + random_rows(
            50,
            knumh=condition_ids,
            tabname=["KONP"],
            kunnr=weighted_pool("", " ", "C", None),
            kbetr=prices,
        ),
        "class_records": random_rows(
            70,
            objek=[
                f"{category}{bom}{number}"
                for category in "EEM"
                for bom in BOMS[:12]
                for number in ("1", "11")
            ],
            tabname=["INOB"],
            klart=weighted_pool("023", "23", "O23", None),
            cuobj=object_ids + [None],
        )
        + random_rows(
            90,
            objek=object_ids,
            tabname=["AUSP"],
            klart=weighted_pool("023", "23", None),
            atinn=[
                "444",
                "0000000409",
                "523.5",
                "518",
                "477",
                "529",
                "16648",
                "16649",
                "999",
                "9" * 30,
                "?",
                None,
            ],
            atflv=[1.0, 2.0, 2.5, 0.5, -0.0, 0.0, None],
        ),
        "material_records": random_rows(
            16, matnr=MATERIALS + [""], tabname=["MARA"], mstdv=DATES + [None]
        )
        + random_rows(
            35,
            matnr=MATERIALS,
            tabname=["MBEW"],
            bwkey=["1100", "2800", "9", None],
            bwtar=weighted_pool("", " ", None),
            vprsv=["S", "V", "s", None],
            stprs=prices,
            verpr=prices,
        ),
    }
    return {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
