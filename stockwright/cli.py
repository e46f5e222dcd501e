"""Command-line interface: one command per job, stream and query, plus ``sql`` for ad-hoc queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from stockwright.catalog import entry_points
from stockwright.functions.calendar import CALENDARS, HolidayCalendar
from stockwright.functions.demand_model import ModelSettings
from stockwright.jobs.dashboard import pair_chart
from stockwright.jobs.forecast_log import (
    compare_runs,
    list_degrading_models,
    restore_forecast,
)
from stockwright.jobs.mart_decisions import DECISIONS, decide
from stockwright.jobs.promotion import rank_runs
from stockwright.jobs.serving import publish_views, sql, stored_folders
from stockwright.operators.vendors import Weights
from stockwright.session import build_session


def _series_count(text: str) -> int | None:
    return None if text == "all" else int(text)


def _weights(text: str) -> Weights:
    overshoot, lateness, defects, variability = map(float, text.split(","))
    return Weights(overshoot, lateness, defects, variability)


def _model(text: str) -> ModelSettings:
    settings = (setting.split("=") for setting in text.split(","))
    return ModelSettings(**{name: float(value) for name, value in settings})


def _calendar(name: str) -> HolidayCalendar:
    if name not in CALENDARS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(CALENDARS)}")
    return CALENDARS[name]


_STORED_RESULT_COMMANDS = (
    decide,
    compare_runs,
    rank_runs,
    restore_forecast,
    list_degrading_models,
    pair_chart,
    sql,
    publish_views,
    stored_folders,
)

# argparse settings for each entry point parameter.
_OPTIONS = {
    "data_dir": {"help": "the folder of input tables"},
    "out_dir": {"help": "the folder of result tables; without it, nothing is kept"},
    "as_of": {"type": date.fromisoformat, "help": "the business day; by default today"},
    "run_at": {
        "type": datetime.fromisoformat,
        "help": "the run time; by default 06:00 that day",
    },
    "top_n": {"type": _series_count, "help": "how many series to forecast, or 'all'"},
    "horizon_days": {"type": int, "help": "days to forecast"},
    "holdout_days": {
        "type": int,
        "help": "latest days kept from the models to measure them",
    },
    "model": {
        "type": _model,
        "help": "such as changepoint_prior_scale=0.5,interval_width=0.9",
    },
    "holidays": {"type": _calendar, "help": " or ".join(CALENDARS)},
    "external_run_id": {"help": "the scheduler's id of this run, for the run log"},
    "weights": {"type": _weights, "help": "overshoot,lateness,defects,variability"},
    "service_level": {
        "type": float,
        "help": "one level for all pairs instead of their class's",
    },
    "days": {"type": int, "help": "how many daily runs to catch up on"},
    "periods": {"type": int, "help": "how many past holdout periods to test on"},
    "sample_rows": {"type": int, "help": "rows per sample"},
    "policy_dir": {"help": "the folder of the two policy tables"},
    "mart_dir": {"help": "the folder of the stored marts"},
    "only": {"nargs": "+", "choices": DECISIONS, "help": "the decisions to take"},
    "candidates": {"type": int, "help": "how many reorder points to try for each pair"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the last day of demand to learn from",
    },
    "run_id": {"help": "the id of a logged forecast run"},
    "run_ids": {"nargs": "+", "help": "the ids of the logged runs to choose from"},
    "baseline_run_id": {"help": "the id of the logged run to compare with"},
    "candidate_run_id": {"help": "the id of the logged run to judge"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "the end of the week; by default now",
    },
    "sku_id": {"help": "the SKU to show"},
    "warehouse_id": {"help": "the warehouse to show"},
    "batch_dir": {"help": "the folder that holds the batch as fact_shipments.parquet"},
    "batch_number": {"type": int, "help": "a number that rises with every batch"},
    "regions": {"nargs": "*", "help": "the regions to keep"},
    "classes": {"nargs": "*", "help": "the ABC classes to keep"},
    "peak_days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the peak trading days",
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files to take into one micro-batch",
    },
    "interval": {"help": "keep running and poll this often, such as '5 minutes'"},
    "database": {"help": "the catalog database to hold the views"},
    "statement": {"help": "the Spark SQL to run"},
}

# DataFrame parameters, which cannot be passed on the command line.
_PYTHON_ONLY_PARAMS = ("all_series",)


def _add_options(
    subparser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        if name in _PYTHON_ONLY_PARAMS:
            continue
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **_OPTIONS[name],
        )
    subparser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    subparser.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    subparser.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*entry_points().values(), *_STORED_RESULT_COMMANDS):
        name = function.__name__
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), function
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function, num_rows, save_path = (
        options.pop(name) for name in ("function", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    result = function(build_session(f"stockwright {function.__name__}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=150)
