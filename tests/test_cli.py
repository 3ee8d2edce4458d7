"""The command line lists every named query."""

from __future__ import annotations

from panelworks.__main__ import main


def test_list_names_the_queries(capsys):
    main(["list"])
    names = set(capsys.readouterr().out.split())
    assert {"period_ranking_gap", "build_clean_panel", "stream_current_observations", "kmeans_assign", "revision_impact"} <= names
    assert len(names) >= 90
