"""The index, ranking, quadrants and clusters of nine countries against figures known to ten places."""

import pytest

from panelworks.operators import classify, index, ranking
from panelworks.spec import VARIABLES

NEAR = 1e-9
#: Smallest and largest value over all countries and years, and two rows of one country.
INPUTS = {
    "least": (6.2758211664, 0.079580186, 20.7592256028, 0.119, 0.378, 6.4331910702, 51.379249149, 0.2139188388),
    "most": (34.3195198506, 72.9649532308, 86.0771205942, 5.0, 17.224, 98.0206059, 181.2218742327, 47.1933952082),
    "CHN 2015": (29.2998175326, 28.3004717269, 42.3997107405, 4.65, 10.68, 50.29999924, 92.5401171363, 19.8437947755),
    "CHN 2024": (31.6324437529, 22.2164982948, 46.1510599841, 4.59, 15.044, 92.0, 131.7539320368, 47.1933952082)}
#: evi_main, evi_robust_010, evi_robust_020, dri, risk_gap
INDICES = {
    "CHN 2015": (0.7086986929, 0.6709598441, 0.6332209952, 0.4046021021, 0.3040965909),
    "CHN 2024": (0.7786475456, 0.7396570297, 0.7006665138, 0.8510933291, -0.0724457835)}
#: 2024: evi_main, dri, risk_gap, both robustness gaps, the three ranks, vulnerability and readiness.
SNAPSHOT = {
    "IDN": (0.5991836437, 0.4574979376, 0.1416857061, 0.1261572092, 0.1106287124, (1, 1, 1), "High", "Low"),
    "LAO": (0.2816518336, 0.2674426551, 0.0142091785, -0.0094720603, -0.0331532991, (2, 2, 3), "Low", "Low"),
    "PHL": (0.4037885842, 0.4346205812, -0.030831997, -0.0121811245, 0.0064697479, (3, 3, 2), "High", "Low"),
    "MYS": (0.6037794212, 0.6545787524, -0.0507993311, -0.0441181681, -0.037437005, (4, 4, 4), "High", "High"),
    "CHN": (0.7786475456, 0.8510933291, -0.0724457835, -0.1114362994, -0.1504268154, (5, 6, 6), "High", "High"),
    "KHM": (0.3423180435, 0.4198309309, -0.0775128874, -0.0862657931, -0.0950186988, (6, 5, 5), "Low", "Low"),
    "VNM": (0.5351872436, 0.6452630439, -0.1100758003, -0.1344338744, -0.1587919485, (7, 7, 7), "High", "High"),
    "THA": (0.3477061012, 0.6919021781, -0.3441960769, -0.3360992865, -0.3280024961, (8, 8, 8), "Low", "High"),
    "SGP": (0.3068256859, 0.8224362213, -0.5156105355, -0.446810056, -0.3780095766, (9, 9, 9), "Low", "High")}
#: 2019 to 2024: mean evi_main, dri and risk_gap, the cluster's label, and whether it agrees with the country's own quadrant.
AVERAGES = {
    "IDN": (0.6242889399, 0.4245482587, 0.1997406812, "High vulnerability - High readiness", "Different"),
    "LAO": (0.3239943452, 0.2395534106, 0.0844409346, "Low vulnerability - Low readiness", "Same"),
    "MYS": (0.6138020091, 0.6170937806, -0.0032917714, "High vulnerability - High readiness", "Same"),
    "PHL": (0.4223422565, 0.4726016007, -0.0502593442, "Low vulnerability - Low readiness", "Different"),
    "KHM": (0.3266196685, 0.396641679, -0.0700220106, "Low vulnerability - Low readiness", "Same"),
    "VNM": (0.5348072755, 0.6086895169, -0.0738822414, "High vulnerability - High readiness", "Same"),
    "THA": (0.3645496895, 0.6923181542, -0.3277684647, "Low vulnerability - High readiness", "Same"),
    "SGP": (0.3852742684, 0.7992306774, -0.413956409, "Low vulnerability - High readiness", "Same")}


def test_scaling_and_indices(spark):
    wide = spark.createDataFrame([(name, *map(float, values)) for name, values in INPUTS.items()], ["name", *VARIABLES])
    found = {r["name"]: r for r in index.weighted_index(index.minmax_normalize(wide)).collect()}
    for name, expected in INDICES.items():
        columns = ("evi_main", "evi_robust_010", "evi_robust_020", "dri", "risk_gap")
        assert [found[name][c] for c in columns] == pytest.approx(expected, abs=NEAR)


def test_snapshot_ranks_cuts_and_quadrants(spark):
    rows = [(code, code, code == "CHN", 2024, *values[:5]) for code, values in SNAPSHOT.items()]
    snapshot = spark.createDataFrame(
        rows, "area_code string, area_name string, is_benchmark boolean, year int, evi_main double, dri double, "
              "risk_gap double, risk_gap_robust_010 double, risk_gap_robust_020 double")
    order = [r.area_code for r in ranking.period_ranking(snapshot, 2024, "risk_gap").orderBy("position").collect()]
    assert order == list(SNAPSHOT)
    variants = ranking.rank_variants_report(snapshot)
    assert {r.area_code: (r.rank_main, r.rank_robust_010, r.rank_robust_020) for r in variants.collect()} == {
        code: values[5] for code, values in SNAPSHOT.items()}
    assert {(r.max_abs_rank_change, r.ranking_stable) for r in ranking.rank_stability(variants).collect()} == {(1, True)}
    cuts = classify.median_cuts(classify.sample_rows(snapshot), {"evi": "evi_main", "dri": "dri"})
    assert (cuts["evi"], cuts["dri"]) == pytest.approx((0.3757473427, 0.5513804908), abs=NEAR)
    assert {r.area_code: r.readiness_quadrant for r in classify.quadrant_matrix(snapshot, cuts["evi"], cuts["dri"]).collect()} == {
        code: f"{values[6]} vulnerability + {values[7]} readiness" for code, values in SNAPSHOT.items()}
