"""Run a corpus job over a folder of tables, and write its result."""

import argparse
import inspect

from ingot.llm import jobs
from ingot.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
}

parser = argparse.ArgumentParser(prog="ingot.llm", description=__doc__)
parser.add_argument("job", choices=JOBS)
parser.add_argument("--data-dir", required=True, help="the folder of the input tables")
parser.add_argument("--result", required=True, help="a new folder for the result")
parser.add_argument(
    "--master", help="the Spark master; by default spark-submit decides"
)
options = parser.parse_args()
JOBS[options.job](build_session(options.master), options.data_dir).write.parquet(
    options.result
)
