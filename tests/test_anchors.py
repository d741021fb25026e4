import pytest

from roomflow.plans import anchors, diagnostics, estimates
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (anchors.normalize_anchors, anchors.NORMALIZE_ANCHORS_SQL),
    (anchors.anchor_window_labels, anchors.ANCHOR_WINDOW_LABELS_SQL),
    (anchors.interpolated_labels, anchors.INTERPOLATED_LABELS_SQL),
    (anchors.pseudo_labels, anchors.PSEUDO_LABELS_SQL),
    (anchors.occupancy_bands, anchors.OCCUPANCY_BANDS_SQL),
    (anchors.nearest_sample, anchors.NEAREST_SAMPLE_SQL),
    (estimates.outdoor_co2_sensitivity, anchors.OUTDOOR_CO2_SENSITIVITY_SQL),
    (diagnostics.anchor_comparison, anchors.ANCHOR_COMPARISON_SQL),
    (anchors.label_provenance, anchors.LABEL_PROVENANCE_SQL),
    (anchors.label_coverage, anchors.LABEL_COVERAGE_SQL),
], ids=["normalize_anchors", "anchor_window_labels", "interpolated_labels", "pseudo_labels", "occupancy_bands",
        "nearest_sample", "outdoor_co2_sensitivity", "anchor_comparison", "label_provenance", "label_coverage"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_anchor_jobs_match_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_labels_are_ordered_and_unique(spark, small_dir):
    lab = anchors.pseudo_labels(spark, small_dir).toPandas()
    assert not lab.duplicated(["room_id", "ts"]).any()
    got = lab[lab["has_pseudo_label"]]
    assert ((got["label_low"] <= got["label_mid"]) & (got["label_mid"] <= got["label_high"])).all()
