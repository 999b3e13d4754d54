"""Design rules of the library, checked on its source: no row-at-a-time
Python in plans, no cross joins, no RDDs, no local checkpoints, and nothing
but tiny status or metadata collected to the driver."""

from __future__ import annotations

import pathlib
import re

import leaselake

SOURCE = pathlib.Path(leaselake.__file__).parent
FORBIDDEN = {
    "localCheckpoint": r"\blocalCheckpoint\(",
    "RDD": r"\.rdd\b",
    "Python UDF": r"\b(udf|pandas_udf)\(",
    "cross join": r"crossJoin\(|how=\"cross\"",
    "toPandas": r"\btoPandas\(",
}
#: The only places that bring rows to the driver: a command line printing
#: status rows.
COLLECT_ALLOWED = {"__main__.py"}


def library_files():
    return sorted(p for p in SOURCE.rglob("*.py"))


def test_no_forbidden_apis():
    for path in library_files():
        text = path.read_text()
        for rule, pattern in FORBIDDEN.items():
            assert not re.search(pattern, text), f"{path.name}: {rule}"


def test_no_collect_of_data():
    for path in library_files():
        if path.name in COLLECT_ALLOWED:
            continue
        assert ".collect()" not in path.read_text(), path.name
