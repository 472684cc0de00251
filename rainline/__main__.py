"""Command line: ``python -m rainline enrich <trips> <weather> <out>`` and
``python -m rainline enrich-local <trips> <weather> <out> [zone]``.

Inputs are folders or globs of text files, or line tables ending in
``.parquet``. Each run writes a new folder under ``<out>`` named by its start
time in epoch milliseconds and prints the elapsed whole seconds. Wrong
arguments exit with code 2; a failed job exits non-zero.
"""

from __future__ import annotations

import sys
import time

USAGE = ("usage: python -m rainline enrich <trips> <weather> <out>\n"
         "       python -m rainline enrich-local <trips> <weather> <out> [zone]")


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("enrich", "enrich-local"):
        print(USAGE, file=sys.stderr)
        return 2
    command, paths = argv[0], argv[1:]
    if command == "enrich" and len(paths) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    if command == "enrich-local" and len(paths) not in (3, 4):
        print(USAGE, file=sys.stderr)
        return 2
    from rainline.plans.runs import DEFAULT_ZONE, run_enrichment
    from rainline.session import build_session

    start = time.time()
    spark = build_session("rainline-enrich")
    try:
        zone = (paths[3] if len(paths) == 4 else DEFAULT_ZONE) if command == "enrich-local" else None
        path, _ = run_enrichment(spark, paths[0], paths[1], paths[2], zone=zone)
    except Exception as exc:
        print(f"job failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    print(path)
    print(int(time.time() - start))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
