"""Run the whole flow from the command line.

    spark-submit --py-files staylake.zip --conf spark.checkpoint.dir=<shared folder> \
        staylake/__main__.py <feeds folder> <output folder>

or ``python -m staylake <feeds folder> <output folder>`` locally. Bronze, silver, gold and the
layer check results are written under the output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from staylake.plans import medallion


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staylake", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="folder holding the stored feed tables")
    parser.add_argument("out", help="folder for the bronze, silver, gold and check tables")
    parser.add_argument("--grain", default="day", choices=["day", "month", "year"],
                        help="partition grain of the silver and gold tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("staylake").getOrCreate()
    gold = medallion.run(spark, args.root, args.out, args.grain)
    print(f"gold rows: {gold.count()}")


if __name__ == "__main__":
    main()
