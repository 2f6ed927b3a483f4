"""Withdrawn loads and restated figures."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from gridlens.plans import restatement, rollback
from gridlens.plans.marts import MIX_COLUMNS
from gridlens.sources.raw_table import RawTable
from gridlens.sources.sinks import read_back
from gridlens.sources.tables import read_catalog, read_observations
from gridlens.schemas import RAW_SCHEMA
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (rollback.load_rollback_job, rollback.LOAD_ROLLBACK_SQL),
    (restatement.mix_restatement_job, restatement.MIX_RESTATEMENT_SQL),
], ids=["load_rollback", "mix_restatement"])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_loads_leave_and_return_whole(spark, odd_dir, tmp_path):
    catalog, marts = read_catalog(spark, odd_dir), str(tmp_path / "marts")
    table = RawTable(spark, str(tmp_path / "raw"))
    table.append(read_observations(spark, odd_dir))

    def state():
        return (Counter(map(str, table.read().collect())), Counter(map(str, table.withdrawn().collect())),
                Counter(map(str, read_back(spark, f"{marts}/generation_mix", MIX_COLUMNS).collect())))

    first, last = date(2023, 1, 1), date(2024, 12, 31)
    rollback.put_back_loads(spark, table, catalog, marts, first, last)
    before = state()
    rollback.withdraw_loads(spark, table, catalog, marts, first, last)
    after = state()
    assert after[1] and after[0] + after[1] == before[0] and after[2] != before[2]
    assert rollback.withdraw_loads(spark, table, catalog, marts, first, last).isEmpty() and state() == after
    table.compact()
    assert state()[1] == after[1]
    rollback.put_back_loads(spark, table, catalog, marts, first, last)
    assert set(state()[0]) == set(before[0]) and not state()[1] and state()[2] == before[2]


def test_a_stopped_withdrawal_changes_nothing(spark, odd_dir, tmp_path, monkeypatch):
    table = RawTable(spark, str(tmp_path / "raw"))
    table.append(read_observations(spark, odd_dir))
    n = table.read().count()

    def stop(folder):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(table, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.withdraw(date(2020, 1, 1), date(2030, 1, 1))
    assert (table.read().count(), table.withdrawn().count()) == (n, 0)


def test_restated_figures_by_hand(spark, tiny_dir):
    day = datetime(2023, 6, 1, 12, tzinfo=timezone.utc)
    early, late = datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 6, 1, tzinfo=timezone.utc)

    def row(series, n, value, fetched):
        return series, "DE", "day", int((day + timedelta(days=n)).timestamp() * 1000), value, fetched.date(), fetched

    raw = spark.createDataFrame([
        row(3301, 0, 1000.0, early), row(3301, 0, 3000.0, late), row(3301, 1, 5000.0, late), row(3301, 2, 2000.0, early),
        row(3302, 0, 4500.0, late)], RAW_SCHEMA)
    got = {r.filter_id: tuple(r)[2:] for r in restatement.mix_restatement(raw, read_catalog(spark, tiny_dir)).collect()}
    assert got[3301][:6] == (3.0, 5.0, 2.0, 10.0, 1, 1)
    assert got[3302][:6] == (0.0, 4.5, 0.0, 4.5, 1, 0)
    assert got[3301][6] == 100.0 and got[3302][6] is None
    assert got[3301][7] == pytest.approx(100 * (10 / 3) / (10 / 3 + 4.5))
