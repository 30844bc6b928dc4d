"""Look up a query function of the library by its name."""

from __future__ import annotations

from supportlake.plans import activity, quality_reports, retrieval, runs, zone_queries

MODULES = (quality_reports, retrieval, runs, zone_queries, activity)


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
