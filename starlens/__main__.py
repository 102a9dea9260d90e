"""Command line: run one job over a data folder and show or save its result.

    python -m starlens share_by_decade /data/awards
    python -m starlens build_star /data/awards --out /data/star
    python -m starlens build_star /data/delivery --delivery csv --out /data/star
    python -m starlens multi_award_films /data/awards --save /data/reports/multi_award_films
"""

from __future__ import annotations

import argparse
import inspect

from starlens import jobs
from starlens.session import build_session


# Readers with the job signature that return inputs rather than results.
READERS = ("award_lines", "stored_star")


def available_jobs() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and n not in READERS
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="starlens", description="Run a starlens job over a data folder.")
    p.add_argument("job", choices=available_jobs())
    p.add_argument("data_dir", help="folder with award_rows.parquet (or .csv) and the star tables")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--shuffle-partitions", type=int, default=8)
    p.add_argument("--delivery", choices=sorted(jobs.READ_LINES), help="format of the delivered lines (parquet)")
    p.add_argument("--out", help="folder a loading job writes its star to")
    p.add_argument("--save", help="write the result as Parquet here instead of showing it")
    p.add_argument("--rows", type=int, default=20, help="rows to show")
    args = p.parse_args(argv)

    spark = build_session(args.master, args.shuffle_partitions)
    fn = getattr(jobs, args.job)
    given = {"out_dir": args.out, "delivery": args.delivery}
    kwargs = {k: v for k, v in given.items() if v and k in inspect.signature(fn).parameters}
    df = fn(spark, args.data_dir, **kwargs)
    if args.save:
        df.write.mode("overwrite").parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
