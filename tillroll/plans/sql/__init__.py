"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it checks and reads the input tables as
views named ``trans``, ``item_catalog``, ``bundles``, ``rule_requests``, ``carts``
and ``checkouts``. Percentages use the same integer half-up rounding as the jobs,
written independently as ``(2000*a + b) // (2*b) / 10``. Timestamps are
returned as UTC wall-clock values without a zone, as Spark returns them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    # the stream keeps current what the batch job works out anew
    out["streaming_cart_recommendations"] = out["cart_recommendations"]
    return dict(sorted(out.items()))
