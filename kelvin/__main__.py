"""Run one job by name and write its result as Parquet.

    python -m kelvin <job> <tables folder> <output folder>
    python -m kelvin --explain <job> <tables folder>
    python -m kelvin --list
"""

from __future__ import annotations

import sys

from kelvin.plans.catalog import JOBS
from kelvin.session import build_session


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        for name in sorted(JOBS):
            print(name)
        return 0
    if argv[:1] == ["--explain"] and len(argv) == 3 and argv[1] in JOBS:
        spark = build_session(app=f"kelvin-{argv[1]}")
        JOBS[argv[1]](spark, argv[2]).explain("formatted")
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    name, tables, output = argv
    spark = build_session(app=f"kelvin-{name}")
    JOBS[name](spark, tables).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
