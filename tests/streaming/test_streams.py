"""Tests for the streaming jobs on small input batches, with restarts between runs and crash recovery."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans.boms.loads import LATEST_LINES_TABLE
from martwright.sources.tables import read_table
from martwright.streaming import boms, hospitals, matching, reports
from martwright.streaming.feeds import read_landing_stream
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_same_rows,
    make_landing,
    make_landing_arrow_table,
    collect_sorted,
)


class StreamHarness:
    """Manages the input directories, checkpoint and namespace for one streaming job."""

    def __init__(self, spark, base_dir, namespace):
        self.spark = spark
        self.folder = base_dir
        self.namespace = namespace
        self.target = namespace, str(base_dir / "checkpoint")
        self._file_numbers = count()

    def feed(self, table, *batches):
        """Write each batch to a Parquet file and return the table's stream, reading one file per micro-batch."""
        input_dir = self.folder / table
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            pq.write_table(
                make_landing_arrow_table(table, rows), self.folder / "arriving"
            )
            (self.folder / "arriving").rename(
                input_dir / f"{next(self._file_numbers)}.parquet"
            )
        return read_landing_stream(self.spark, str(input_dir), table, files_per_batch=1)

    def crash(self):
        """Simulate a crash between writing and committing the last batch by deleting its checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def rows(self, table, *columns):
        return collect_sorted(
            read_table(self.spark, f"{self.namespace}.{table}"), *columns
        )


@pytest.fixture
def rig(spark, tmp_path, namespace):
    return StreamHarness(spark, tmp_path, namespace)


def test_latest_lines(rig):
    def run(*batches):
        boms.maintain_latest_lines(
            rig.feed("bom_lines", *batches), *rig.target
        ).awaitTermination()
        return rig.rows(LATEST_LINES_TABLE, "stpoz", "idnrk")

    assert run([dict(stpoz="10"), dict(stpoz="99", postp="T"), dict(stlkn=None)]) == [
        ("10", "M")
    ]
    assert run(
        [dict(stpoz="9"), dict(stpoz="9")], [dict(stpoz="9", idnrk=None), {}]
    ) == [("9", "M"), ("9", None)]
    rig.crash()
    assert run() == [("9", "M"), ("9", None)]


def test_stream_with_trigger_interval_processes_new_files(rig):
    query = boms.maintain_latest_lines(
        rig.feed("bom_lines"), *rig.target, interval="100 milliseconds"
    )
    try:
        for counter in ("1", "2"):
            rig.feed("bom_lines", [dict(stpoz=counter)])
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rig.rows(LATEST_LINES_TABLE, "stpoz") == [(counter,)]
    finally:
        query.stop()


def test_restart_fails_when_target_table_is_missing(rig):
    boms.maintain_latest_lines(
        rig.feed("bom_lines", [{}]), *rig.target
    ).awaitTermination()
    rig.spark.sql(f"DROP VIEW {rig.namespace}.{LATEST_LINES_TABLE}")
    with pytest.raises(StreamingQueryException, match="is missing"):
        boms.maintain_latest_lines(
            rig.feed("bom_lines", [{}]), *rig.target
        ).awaitTermination()


def test_line_counts(rig):
    def run(*batches):
        boms.maintain_line_counts(
            rig.feed("bom_status", *batches), *rig.target
        ).awaitTermination()
        return rig.rows(boms.LINE_COUNTS_TABLE, "live_lines", "deleted_lines")

    assert run(
        [
            dict(stasz="9", lkenz="X"),
            dict(stlkn="2", lkenz=None),
            dict(stlkn="3", stasz="x"),
        ]
    ) == [(0, 2)]
    assert run([dict(stasz="10"), dict(stlkn="2", stasz="0")]) == [(1, 1)]
    rig.crash()
    assert run() == [(1, 1)]


def test_priced_lines(spark, rig):
    landing = make_landing(
        spark,
        object_texts=[
            dict(objkey="M", tabname="MAKT", txt=text)
            for text in ("Seal", "Gasket", None)
        ],
        price_records=[
            dict(
                tabname="A909",
                knumh="K",
                matnr="M",
                kschl="PR00",
                vkorg="1100",
                datbi="99991231",
            ),
            *(
                dict(tabname="KONP", knumh="K", kunnr="", kbetr=amount)
                for amount in (4, 5)
            ),
        ],
    )

    def run(*batches):
        boms.emit_priced_lines(
            rig.feed("bom_lines", *batches), landing, *rig.target
        ).awaitTermination()
        return rig.rows(boms.PRICED_LINES_TABLE, "idnrk", "material_text", "line_value")

    assert run([dict(idnrk=None)] * 2) == [(None, None, None)]
    expected = [("M", "Gasket", 15), (None, None, None)]
    assert (
        run([dict(idnrk=None, loaded_at=datetime(2030, 1, 1)), dict(menge=3)])
        == expected
    )
    rig.crash()
    assert run() == expected


def test_hospital_trends(rig):
    def run(*batches):
        hospitals.maintain_trends(
            rig.feed("hospital_years", *batches), *rig.target
        ).awaitTermination()
        return rig.rows(
            hospitals.TRENDS_TABLE, "observations", "slope", "projected_2030"
        )

    first_batch = [
        dict(report_year=2020, hospitals=1),
        dict(report_year=2021, hospitals=3),
        dict(country=None),
    ]
    assert_same_rows(run(first_batch), [(2, 2.0, 21.0)])
    retraction = dict(
        report_year=2021, hospitals=None, loaded_at=DEFAULT_LOADED_AT + timedelta(1)
    )
    stale_update = dict(
        report_year=2020, hospitals=None, loaded_at=DEFAULT_LOADED_AT - timedelta(1)
    )
    assert run([retraction, stale_update]) == [(1, None, None)]
    rig.crash()
    assert run() == [(1, None, None)]


def test_daily_loads(rig):
    def run(*batches):
        reports.maintain_daily_loads(
            rig.feed("bom_lines", *batches), *rig.target
        ).awaitTermination()
        assert rig.rows(reports.COPY_TABLE) == rig.rows(reports.REPORT_TABLE)
        return rig.rows(reports.COPY_TABLE)

    day = date(2022, 5, 1)
    assert run([dict(datuv="20220424"), dict(datuv="20220423")]) == [
        (day, "E", 2, 1, 0, 2)
    ]
    expected = [(day, "E", 3, 1, 1, 3), (day, None, 1, 0, 0, None)]
    assert (
        run(
            [
                dict(datuv="00000000"),
                dict(stlty=None, menge=None, loaded_at=datetime(2022, 5, 1)),
            ]
        )
        == expected
    )
    rig.crash()
    assert run() == expected


@pytest.fixture
def match(rig):
    """Return a function that runs the matching job on line and status batches and returns all match lags so far."""

    def run(line_batches, status_batches):
        streams = rig.feed("bom_lines", *line_batches), rig.feed(
            "bom_status", *status_batches
        )
        matching.emit_status_matches(*streams, *rig.target).awaitTermination()
        return [lag for (lag,) in rig.rows(matching.MATCHES_TABLE, "lag_micros")]

    return run


def test_status_join_waits_for_lagging_stream(rig, match):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    next_year = datetime(2023, 5, 1)
    assert match([[{}, {}, dict(loaded_at=next_year)]], []) == []

    lags = (-hour - microsecond, -hour, hour, hour + microsecond)
    status_rows = [
        *(dict(loaded_at=DEFAULT_LOADED_AT + lag) for lag in lags),
        dict(stlkn=None),
        dict(loaded_at=next_year + microsecond),
    ]
    expected = [-3_600_000_000] * 2 + [1] + [3_600_000_000] * 2
    assert match([], [status_rows]) == expected
    rig.crash()
    assert match([[dict(stlty="M")]], []) == expected


def test_late_arriving_pair_is_matched_exactly_once(rig, match):
    for expected_count, days in enumerate([0, 5, 1], start=1):
        batch = [dict(loaded_at=DEFAULT_LOADED_AT + timedelta(days))]
        assert match([batch], [batch]) == [0] * expected_count
    rig.crash()
    assert match([], []) == [0] * 3


def test_pair_is_matched_across_period_boundary(match):
    boundary = datetime(1970, 1, 1) + timedelta(weeks=4 * 680)
    assert match([], [[dict(loaded_at=boundary)]]) == []
    assert match([[dict(loaded_at=boundary - timedelta(microseconds=1))]], []) == [1]
