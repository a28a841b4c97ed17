"""Command-line entry points for the whole jobs.

Run ``python -m sparkmine.cli <job> --help``. Every job reads its inputs with an
explicit schema and writes Parquet under the given output folder. On a cluster, set
``spark.checkpoint.dir`` to shared storage (for example through ``--conf`` of
``spark-submit``); jobs that rank or iterate cut their lineage there.
"""

from __future__ import annotations

import argparse
import json

from sparkmine.session import build_session


def _jobs():
    from sparkmine.plans import clustering, neighbors, numbers, records, text
    return {
        "inverted-index": (text.build_inverted_index, ["input", "output"]),
        "keywords": (text.build_keyword_list, ["input", "output"]),
        "distinct-lines": (text.write_distinct_lines, ["input", "output"]),
        "ingest-corpus": (text.ingest_corpus_lines, ["input", "output", "quarantine"]),
        "sorted-index": (text.export_sorted_index, ["input", "output"]),
        "ingest-records": (records.ingest_sort_records, ["input", "output", "quarantine"]),
        "sort-records": (records.sort_records_globally, ["input", "output"]),
        "parse-numbers": (numbers.parse_number_lines, ["input", "output", "quarantine"]),
        "sort-numbers": (numbers.sort_numbers, ["input", "output"]),
        "ingest-points": (clustering.ingest_points, ["input", "output", "quarantine"]),
        "kmeans": (clustering.cluster_points, ["points", "centers", "output"]),
        "ingest-samples": (neighbors.ingest_labeled_points, ["input", "output", "quarantine"]),
        "knn-classify": (neighbors.classify_queries, ["train", "queries", "output", "k"]),
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="sparkmine")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, args) in jobs.items():
        p = sub.add_parser(name)
        for a in args:
            if a == "k":
                p.add_argument("--k", type=int, default=5)
            else:
                p.add_argument(f"--{a}", required=True)
        p.add_argument("--master", default=None)
    ns = parser.parse_args(argv)
    fn, args = jobs[ns.job]
    spark = build_session(f"sparkmine-{ns.job}", master=getattr(ns, "master", None))
    result = fn(spark, *[getattr(ns, a) for a in args])
    print(json.dumps({"job": ns.job, "result": str(result)}))


if __name__ == "__main__":
    main()
