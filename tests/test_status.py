"""Series status: the first reason a series cannot be backtested."""

from __future__ import annotations

from backcast.operators.prepare import prepare_panel, series_status
from conftest import make_panel, panel_rows


def test_status_reasons(spark):
    rows = (
        panel_rows("OK36", [10.0 + i for i in range(36)])
        + panel_rows("SHORT23", [10.0] * 23)
        + panel_rows("HW24", [10.0] * 24)
        + panel_rows("HW35", [10.0] * 35)
        + panel_rows("GAP", [10.0] * 12 + [...] + [10.0] * 30)
        + panel_rows("NULLREV", [10.0] * 12 + [None] + [10.0] * 30)
        + panel_rows("DUP", [10.0] * 40)
        + panel_rows("DUP", [11.0], start=5)
        + panel_rows("ZERO", [10.0] * 3 + [0.0] + [10.0] * 40)
        + panel_rows(None, [10.0] * 40)
    )
    got = {
        r.merchant_id: r
        for r in series_status(prepare_panel(make_panel(spark, rows))).collect()
    }
    assert None not in got
    assert got["OK36"].status == "ok" and got["OK36"].reason is None
    assert got["OK36"].n_months == 36 and got["OK36"].n_rows == 36
    assert got["SHORT23"].status == "too_short"
    assert got["HW24"].status == "fit_failed"
    assert got["HW35"].status == "fit_failed"
    assert got["GAP"].status == "missing_target"
    assert "2021-01-01" in got["GAP"].reason
    assert got["NULLREV"].status == "missing_target"
    assert got["DUP"].status == "duplicate_period"
    assert got["DUP"].n_rows == 41
    assert got["ZERO"].status == "fit_failed"
    assert "2020-04-01" in got["ZERO"].reason
