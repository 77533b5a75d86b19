"""Reference SQL (DuckDB dialect) stating the result of queries that plain SQL can state.

Each query's SQL lives in ``plans/sql/<query>.sql`` beside the job that computes it; tests compare the job
with it over the same tables registered as views.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("campaignlens.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


ORACLES: dict[str, str] = _load()

# Queries whose SQL leaves some output columns open (newly issued ids, forecasts) and states only the others.
PARTIAL: frozenset[str] = frozenset({"append_submissions", "stream_append_submissions", "submission_forecast"})
