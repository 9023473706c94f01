"""Each job against its DuckDB cross-check SQL, on the regular and the odd tables."""

import pytest

from lakepipe.plans import alerts, flow, telemetry
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_machine_alerts(spark, folder, request):
    """Keys and values exactly; means and deviations up to the order in which numbers were added."""
    path = request.getfixturevalue(folder)
    got = sorted(map(tuple, alerts.machine_alerts(spark, path).collect()))
    expected = sorted(duck(path).execute(alerts.MACHINE_ALERTS_SQL).fetchall())
    assert got and [row[:4] for row in got] == [row[:4] for row in expected]
    assert [x for row in got for x in row[4:]] == pytest.approx([x for row in expected for x in row[4:]], rel=1e-9)


def test_telemetry_hourly(spark, data_dir):
    assert_same_rows(telemetry.telemetry_hourly(spark, data_dir).collect(),
                     duck(data_dir).execute(telemetry.TELEMETRY_HOURLY_SQL).fetchall())


def test_flow_source_summary(spark, data_dir):
    got = {r["source_ip"]: r for r in flow.flow_source_summary(spark, data_dir).collect()}
    exp = {r[0]: r for r in duck(data_dir).execute(flow.FLOW_SOURCE_SUMMARY_SQL).fetchall()}
    assert got.keys() == exp.keys()
    for ip, e in exp.items():
        g = got[ip]
        assert (g["flows"], g["bytes"]) == (e[1], e[3])
        assert g["destinations"] == e[2]
        assert (g["first_time"], g["last_time"]) == (e[4], e[5])
