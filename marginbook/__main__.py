"""Command line: run the export, slice an export folder, or show a named job.

    python -m marginbook export TABLES OUT
    python -m marginbook import-files Trades.csv Transfers.csv Funding.csv ACCOUNT_ID OUT
    python -m marginbook export-csv Trades.csv Transfers.csv Funding.csv ACCOUNT_ID OUT
    python -m marginbook slice OUT 2025-03-01 2025-03-31
    python -m marginbook store-audit TABLES ARCHIVE
    python -m marginbook slice-audit ARCHIVE 2025-03-01 2025-03-31 DEST
    python -m marginbook show usdc_loans TABLES [--rows 20]
    python -m marginbook write usdc_loans TABLES DEST
"""

from __future__ import annotations

import argparse

from marginbook import jobs
from marginbook.plans import audit_archive, export
from marginbook.session import build_session

NAMED_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and not name.startswith("run_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marginbook")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("export", help="write every ledger of the tables as CSV")
    p.add_argument("tables")
    p.add_argument("out")
    for name, does in (("export-csv", "write every ledger of one account's exchange CSV files"),
                       ("import-files", "write the ledgers a tax product imports from one account's exchange CSV files")):
        p = sub.add_parser(name, help=does)
        p.add_argument("trades")
        p.add_argument("transfers")
        p.add_argument("funding")
        p.add_argument("account_id", type=int)
        p.add_argument("out")
    p = sub.add_parser("slice", help="slice an export folder to a date range")
    p.add_argument("folder")
    p.add_argument("start")
    p.add_argument("end")
    p.add_argument("--flat", action="store_true", help="a flat folder of ledger CSV files")
    p = sub.add_parser("store-audit", help="store the audit ledgers by month in a new folder")
    p.add_argument("tables")
    p.add_argument("archive")
    p = sub.add_parser("slice-audit", help="cut stored audit ledgers to a date range, as parquet in a new folder")
    p.add_argument("archive")
    p.add_argument("start")
    p.add_argument("end")
    p.add_argument("dest")
    p = sub.add_parser("show", help="print the first rows of a named job")
    p.add_argument("job", choices=NAMED_JOBS)
    p.add_argument("tables")
    p.add_argument("--rows", type=int, default=20)
    p = sub.add_parser("write", help="write a named job's result as parquet to a new folder")
    p.add_argument("job", choices=NAMED_JOBS)
    p.add_argument("tables")
    p.add_argument("dest")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "export":
        jobs.run_export(spark, args.tables, args.out)
        export.written_files(spark, args.out).orderBy("ledger", "account_id", "pair").show(50, False)
    elif args.command == "export-csv":
        jobs.run_export_from_csv(spark, args.trades, args.transfers, args.funding, args.account_id, args.out)
        export.written_files(spark, args.out).orderBy("ledger", "account_id", "pair").show(50, False)
    elif args.command == "import-files":
        print(jobs.run_import_files_from_csv(spark, args.trades, args.transfers, args.funding, args.account_id, args.out))
    elif args.command == "slice":
        slicer = export.slice_csv_folder if args.flat else export.folder_slice
        out = slicer(spark, args.folder, args.start, args.end)
        print(out)
    elif args.command == "store-audit":
        print(jobs.run_store_audit(spark, args.tables, args.archive))
    elif args.command == "slice-audit":
        audit_archive.slice_archive(spark, args.archive, args.start, args.end).write.parquet(args.dest)
    elif args.command == "show":
        getattr(jobs, args.job)(spark, args.tables).show(args.rows, False)
    else:
        getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.dest)


if __name__ == "__main__":
    main()
