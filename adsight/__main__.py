"""Run one job from the command line.

    python -m adsight JOB DATA_DIR [--show] [--out PATH] [--set KEY=VALUE ...]

JOB is a job name such as network_kpi_report or person_profile_store;
DATA_DIR holds the input tables as `<table>.parquet`.  `--show` prints the
first 20 rows ordered by the job's key columns (or all columns), `--out`
writes the result as Parquet, and `--set` passes keyword parameters (for
example `--set day=2026-03-08 --set store_root=/shared/profiles`, or
`--set jdbc_url=... --set jdbc_table=...` for region_count_export, whose
connection properties are a JSON object in `--set jdbc_properties=...`).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from adsight.plans import audience, geo, graph, profiles, reports, streams
from adsight.operators.reports import preview
from adsight.session import builder_with_recommended_conf

# Helpers in the plan modules that are not jobs themselves.
_HELPERS = {"app_dictionary", "stop_words", "event_tag_rows", "tagger_job", "primary_user_id_job", "all_user_ids_job"}

JOBS = {name: fn for module in (reports, profiles, audience, geo, graph, streams)
        for name, fn in vars(module).items()
        if callable(fn) and not name.startswith("_") and name not in _HELPERS
        and getattr(fn, "__module__", "") == module.__name__}
JOBS.update({"primary_user_id": profiles.primary_user_id_job, "all_user_ids": profiles.all_user_ids_job})
for tagger in ("tag_ad_slot", "tag_app", "tag_channel", "tag_os", "tag_network", "tag_carrier", "tag_keywords",
               "tag_region", "tag_business_area"):
    JOBS[tagger] = getattr(profiles, tagger)

# Jobs that print every row.
SHOWN_WHOLE = {"graph_component_listing"}

# Key columns used to order the printed first page.
KEYS = {
    "network_kpi_report": ["networkmannername"], "app_kpi_report": ["app_name"],
    "kpi_by_region": ["provincename", "cityname"], "kpi_by_channel": ["channelid"], "kpi_by_carrier": ["ispname"],
    "region_count_export": ["provincename", "cityname"], "graph_component_listing": ["component"],
    "device_profile_build": ["user_id", "tag"], "person_profile_build": ["person_id", "tag"],
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adsight", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", action="store_true")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    if "jdbc_properties" in params:
        params["jdbc_properties"] = json.loads(params["jdbc_properties"])
    spark = builder_with_recommended_conf(SparkSession.builder.appName(f"adsight-{args.job}")).getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        preview(result, KEYS.get(args.job, result.columns)).show(result.count() if args.job in SHOWN_WHOLE else 20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
