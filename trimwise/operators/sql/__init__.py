"""DuckDB statements of the queries whose result is fully determined by their inputs.

Each ``NAME.sql`` file states query ``NAME`` as one SQL statement over the raw tables (registered
as views under their names), written for DuckDB. Tests run both engines on the same tables and
compare the results, which checks the DataFrame code against an independent statement of it.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
