"""Reference SQL beside the jobs: for each job with a fixed result, a DuckDB
statement over views named after the tables that states what it returns.
The test suite compares every job with its statement."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Job name to reference SQL, for every ``<job>.sql`` in this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
