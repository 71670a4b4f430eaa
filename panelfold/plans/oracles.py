"""DuckDB SQL that states the result of some queries independently of Spark.

Each ``.sql`` file beside the plan modules is named for the query it checks
and reads the raw tables as views under their own names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def oracle_sql() -> dict[str, str]:
    return {
        name[:-4]: open(os.path.join(_HERE, name)).read()
        for name in sorted(os.listdir(_HERE))
        if name.endswith(".sql")
    }
