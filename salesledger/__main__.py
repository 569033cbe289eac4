"""Command line: ``python -m salesledger <job> <raw_dir> [--out DIR]``.

Runs one named job (see :mod:`salesledger.jobs`) over the raw tables in
``raw_dir`` and writes its result as Parquet to ``--out`` (or shows a few rows).
"""

from __future__ import annotations

import argparse
import inspect

from salesledger import jobs
from salesledger.session import local_session


def main() -> None:
    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__)
    p = argparse.ArgumentParser(prog="salesledger")
    p.add_argument("job", choices=names)
    p.add_argument("raw_dir")
    p.add_argument("--out")
    p.add_argument("--cores", default="*")
    a = p.parse_args()
    spark = local_session(a.cores)
    df = getattr(jobs, a.job)(spark, a.raw_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
