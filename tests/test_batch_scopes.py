"""Test that batch processing skips computation for runs that cannot succeed."""

from datetime import date

from tests.helpers import assert_same, make_df, make_full_report, rows
from wattsite.operators.spreads import infer_cadence
from wattsite.plans import batch
from wattsite.sources.tables import SCHEMAS


def test_skips_cadence_inference_for_runs_without_hub(spark, tmp_path, monkeypatch):
    processed_scopes = []

    def infer_cadence_spy(panel):
        processed_scopes.extend(rows(panel.rows.select("scope").distinct()))
        return infer_cadence(panel)

    monkeypatch.setattr(batch, "infer_cadence", infer_cadence_spy)
    run_options = [
        {
            "run_id": 1,
            "start_date": date(2025, 1, 1),
            "end_date": date(2025, 1, 2),
            "hub": "unknown",
        },
        {"run_id": 2, "start_date": date(2025, 2, 1), "end_date": date(2025, 2, 2)},
    ]
    tables = {
        "run_options": run_options,
        "price_reports": make_full_report(["HB_NORTH", *"ABC"], 2),
        "point_lists": [],
    }
    results = batch.run_batch(
        *(make_df(spark, data, SCHEMAS[name]) for name, data in tables.items()),
        str(tmp_path)
    )
    assert_same(results.select("run_id", "status"), [(1, "no_hub"), (2, "no_hub")])
    assert not processed_scopes
