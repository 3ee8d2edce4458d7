"""panelworks: Spark jobs for indicator panels.

An indicator panel holds numeric indicators observed for many areas over
calendar years.  The package ingests raw deliveries (API responses, landed
CSV lines, a monthly observation feed), resolves them to one current value
per cell, audits coverage, forward-fills gaps with a record of every fill,
scales the indicators into weighted composite indices, ranks and classifies
areas, clusters them with MLlib k-means, reconciles independent
recomputations and exports report tables and keyed profiles.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; nothing is computed on the driver except a handful of scalars
(scaling bounds, medians, k-means centres) whose size does not grow with the
data.
"""

from panelworks.spec import GridSpec, IndexSpec, PanelWindows

__all__ = ["GridSpec", "IndexSpec", "PanelWindows"]
