"""Run a job from the command line. Defaults to ``full_run`` if no job name is given."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from jobloom.catalog import jobs
from jobloom.operators.duplicates import DEDUP_KEYS, DEDUP_POLICIES
from jobloom.operators.market import ReportLimits
from jobloom.plans.extraction import MODEL_URL_SETTING, get_live_model
from jobloom.plans.full import PHASES
from jobloom.session import build_session
from jobloom.sources.store import Store
from jobloom.streaming.runner import Pace
from jobloom.vocabulary import BoardConfig


def _json_arg_type(kind: type) -> Callable[[str], object]:
    def json_object(text: str) -> object:
        return kind(**json.loads(text))

    return json_object


# Options passed through to the job as keyword arguments of the same name.
_JOB_OPTIONS = {
    "store_dir": {
        "help": "where the tables live on from job to job (default: a trial run)"
    },
    "phases": {"nargs": "+", "choices": PHASES, "help": "run only these phases"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time to write (default: the current)",
    },
    "batch_size": {"type": int, "help": "commit after this many postings"},
    "max_batches": {"type": int, "help": "stop after this many batches"},
    "backup": {
        "action": argparse.BooleanOptionalAction,
        "help": "save the tables first",
    },
    "require_body": {"action": "store_true", "help": "do not send shells to the model"},
    "canonicalize": {
        "action": "store_true",
        "help": "treat favourite links as their advert",
    },
    "threshold": {"type": int, "help": "failures in a row that suggest a block"},
    "seed": {"type": int, "help": "seed of a random sample"},
    "limit": {"type": int, "help": "length of a top list"},
    "min_count": {"type": int, "help": "count that a pair of skills needs"},
    "limits": {
        "type": _json_arg_type(ReportLimits),
        "help": 'lengths of the reports, as {"skills": 25}',
    },
    "board": {
        "type": _json_arg_type(BoardConfig),
        "help": 'facts of the board, as {"site": "https://..."}',
    },
    "dedup_key": {"choices": DEDUP_KEYS, "help": "what makes postings duplicates"},
    "policy": {"choices": DEDUP_POLICIES, "help": "which of the duplicates stays"},
    "run_id": {"help": "name of a snapshot"},
    "to_run_id": {"help": "name of the snapshot to compare it with"},
    "export_dir": {"help": "new folder for an export"},
    "tokenizer_dir": {"help": "folder of tokenizer files"},
    "model_dir": {"help": "new folder for a fitted classifier"},
}


def main(
    argv: Sequence[str] | None = None, catalog: dict[str, Callable] | None = None
) -> None:
    catalog = catalog or jobs()
    parser = _build_parser(catalog)
    args = parser.parse_args(argv)
    job = catalog[args.job]
    signature = inspect.signature(job)

    options = {
        name: value for name in _JOB_OPTIONS if (value := vars(args)[name]) is not None
    }
    if args.files_per_batch or args.interval:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    try:
        signature.bind(SparkSession, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if "now" in signature.parameters:
        options.setdefault("now", datetime.now())
    for name in {"model", "make_model"}.intersection(signature.parameters):
        if spark.conf.get(MODEL_URL_SETTING, None):
            model = get_live_model(Store(spark, args.data_dir))
            options[name] = model if name == "model" else model.make_model

    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _build_parser(catalog: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = sorted(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in catalog.items()
    )
    parser = argparse.ArgumentParser(
        prog="jobloom",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(summaries).replace("%(", "%%("),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_arg_settings = (
        {"nargs": "?", "default": "full_run"} if "full_run" in catalog else {}
    )
    parser.add_argument("job", choices=catalog, metavar="job", **job_arg_settings)
    parser.add_argument(
        "--data-dir", required=True, help="folder of the feeds and lookup lists"
    )
    for name, settings in _JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", default=None, **settings)
    parser.add_argument(
        "--files-per-batch", type=int, help="most files in one batch of a stream"
    )
    parser.add_argument(
        "--interval", help="keep a stream running, such as every '1 minute'"
    )
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    return parser
