"""Reference SQL kept beside the jobs it describes.

Each ``.sql`` file states, in plain SQL over the input tables (registered as
views under their table names), what a job returns.  Tests run it in an
embedded engine and compare it with the Spark job.
"""

from __future__ import annotations

import os


def load_sql(module_file: str, name: str) -> str:
    """Text of ``<name>.sql`` stored next to ``module_file``."""
    with open(os.path.join(os.path.dirname(module_file), f"{name}.sql")) as fh:
        return fh.read()
