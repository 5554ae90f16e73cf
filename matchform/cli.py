"""Football match form, prediction and recommendation jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform import schema
from matchform.functions.decisions import build_report_labels
from matchform.jobs import results, scoring, seasons, training
from matchform.jobs.end_to_end import (
    recommend_from_season_files,
    report_on_season_files,
)
from matchform.models.fitting import NoTrainingRows, TrainingSet
from matchform.plans.catalog import named_queries
from matchform.session import build_session
from matchform.sources.raw_folder import SEASON_FILE_PATTERN
from matchform.sources.tables import create_local_dataframe
from matchform.streaming import result_feed
from matchform.streaming.predictions import follow_predictions
from matchform.streaming.requests import start_requests_stream
from matchform.streaming.runner import FILES_PER_BATCH, read_feed
from matchform.streaming.season_folder import start_season_folder_stream
from matchform.streaming.team_form import start_team_form_stream

ParsedArgs = argparse.Namespace

_MAX_DISPLAY_ROWS = 200
_MARKETS = {market.label: market for market in training.MARKETS}
_ARGUMENTS = {
    "raw": {"help": "folder of season CSV files"},
    "lines": {"help": "Parquet folder of landed result lines"},
    "updates": {"help": "Parquet folder of result feed messages"},
    "requests": {"help": "Parquet folder of fixture requests"},
    "forecasts": {"help": "Parquet folder of outside forecasts"},
    "matches": {"help": "folder of the stored match table"},
    "features": {"help": "folder of the stored feature table"},
    "models": {"help": "folder of the saved models"},
    "predictions": {"help": "folder of the stored predictions"},
    "market": {"choices": list(_MARKETS)},
    "work": {"help": "folder for the job's tables and its progress"},
    "home": {"help": "name of the host"},
    "away": {"help": "name of the visitor"},
    "name": {
        "choices": list(named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of the input tables"},
    "--pattern": {
        "default": SEASON_FILE_PATTERN,
        "help": "names of the season files (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a missing column or an unreadable date",
    },
    "--split-date": {
        "type": date.fromisoformat,
        "default": schema.SPLIT_DATE,
        "help": "first held-out day (default: %(default)s)",
    },
    "--every": {
        "help": "keep running, with a batch this often, such as '1 minute' (default: stop when caught up)"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files (default: %(default)s)",
    },
    "--division": {
        "help": "division of the files that the download log gives none (default: they are not paired)"
    },
    "--all-models": {
        "action": "store_true",
        "help": "also use the models of both teams scoring and of the goal line",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet (default: print its first rows)"
    },
}
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, ParsedArgs], DataFrame], Sequence[str]]
] = {}
_STREAM_OPTIONS = ("work", "--every", "--files-per-batch")


def _register_command(name: str, *argument_names: str):
    def register(handler):
        _COMMANDS[name] = handler, (*argument_names, "--output")
        return handler

    return register


@_register_command("build-features", "raw", "features", "--pattern", "--strict")
def _build_features(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Turn a folder of season files into the feature table."""
    counts = seasons.build_feature_table(
        spark, options.raw, options.features, options.pattern, options.strict
    )
    return create_local_dataframe(
        spark, [counts], ", ".join(f"{name} bigint" for name in counts._fields)
    )


@_register_command("load-results", "lines", "matches", "features")
def _load_results(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Clean landed result lines into the match table, quarantine the rest and build the feature table."""
    lines = spark.read.parquet(options.lines)
    results.quarantine_lines(lines, f"{options.matches}/rejected_lines")
    results.store_clean_matches(lines, options.matches)
    return results.store_match_features(spark, options.matches, options.features)


@_register_command("apply-updates", "updates", "matches", "features")
def _apply_updates(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Merge feed messages into the match table and refresh the feature rows that they reach."""
    messages = spark.read.parquet(options.updates)
    results.merge_updates(
        messages, options.matches, f"{options.matches}/rejected_updates"
    )
    return results.refresh_features(spark, options.matches, options.features)


def _load_training_set(spark: SparkSession, options: ParsedArgs) -> TrainingSet:
    return training.read_training_set(spark, options.features, options.split_date)


@_register_command("train", "features", "models", "--split-date")
def _train(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit and save the winner and goals models, with their class report, confusion matrix and a sample match."""
    return training.train_and_report(
        _load_training_set(spark, options), options.models
    ).orderBy("section", "item")


@_register_command("train-from-files", "raw", "work", "--pattern")
def _train_from_files(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Run build-features and train on a folder of season files."""
    return report_on_season_files(
        spark, options.raw, options.work, options.pattern
    ).orderBy("section", "item")


@_register_command("train-winner", "features", "models", "--split-date")
def _train_winner(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit, save and evaluate the home/draw/away model."""
    return training.train_winner(_load_training_set(spark, options), options.models)


@_register_command("train-goals", "features", "models", "--split-date")
def _train_goals(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit, save and evaluate the expected-goals models."""
    return training.train_goals(_load_training_set(spark, options), options.models)


@_register_command("train-market", "market", "features", "models", "--split-date")
def _train_market(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit, save and evaluate a model of both teams scoring or of the goal line."""
    return training.train_market(
        spark,
        options.features,
        options.models,
        _MARKETS[options.market],
        options.split_date,
    )


@_register_command("train-challenger", "features", "models", "--split-date")
def _train_challenger(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit, save and evaluate the non-linear winner model."""
    return training.train_challenger(
        spark, options.features, options.models, options.split_date
    )


@_register_command("train-per-league", "features", "models", "--split-date")
def _train_per_league(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit, save and evaluate a winner model for every league."""
    return training.train_winner_per_league(
        spark, options.features, options.models, options.split_date
    )


@_register_command("train-per-division", "features", "models", "--split-date")
def _train_per_division(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Fit, save and evaluate goals models for every division."""
    return training.train_goals_per_division(
        spark, options.features, options.models, options.split_date
    )


@_register_command("teams", "features")
def _list_teams(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """List the teams that can be chosen for a fixture."""
    return scoring.choosable_teams(spark, options.features)


@_register_command("analyse", "features", "models", "home", "away", "--all-models")
def _analyse_fixture(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Report on one fixture, after a table of both teams' form."""
    fixture = create_local_dataframe(
        spark, [(options.home, options.away)], "home_team string, away_team string"
    )
    markets = training.MARKETS if options.all_models else ()
    analyst = scoring.Analyst.load(spark, options.features, options.models, markets)
    analyst.form_tables(fixture).select("metric", "home_value", "away_value").show(
        truncate=False
    )
    return (
        analyst.answer_in_full(fixture)
        .drop(*schema.FEATURES)
        .withColumns(build_report_labels())
    )


@_register_command("analyse-requests", "requests", "features", "models", "--all-models")
def _analyse_requests(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Answer a table of fixture requests."""
    score_requests = (
        scoring.serve_requests if options.all_models else scoring.analyse_requests
    )
    return score_requests(
        spark.read.parquet(options.requests), options.features, options.models
    )


@_register_command(
    "score-upcoming", "lines", "matches", "features", "models", "predictions"
)
def _score_upcoming(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Predict the fixtures that the result lines list without a score."""
    lines = spark.read.parquet(options.lines)
    return scoring.score_upcoming(
        lines, options.matches, options.features, options.models, options.predictions
    )


@_register_command("run-all", "raw", "work", "--pattern", "--division")
def _run_all(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Go from season files to recommendations, resuming after a stop."""
    return recommend_from_season_files(
        spark, options.raw, options.work, options.pattern, options.division
    )


@_register_command("follow-season-files", "raw", *_STREAM_OPTIONS, "--pattern")
def _stream_season_files(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Keep a match table current as season files arrive."""
    trigger_args = options.files_per_batch, options.every
    return start_season_folder_stream(
        spark, options.raw, options.work, *trigger_args, options.pattern
    ).result()


@_register_command("follow-results", "updates", *_STREAM_OPTIONS)
def _stream_results(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Keep the latest state of every match from the result feed."""
    messages = read_feed(
        spark, options.updates, schema.RESULT_UPDATES_SCHEMA, options.files_per_batch
    )
    return result_feed.start_results_stream(
        messages, options.work, options.every
    ).result()


@_register_command("follow-feed-activity", "updates", *_STREAM_OPTIONS)
def _stream_feed_activity(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Keep daily figures on the result feed."""
    messages = read_feed(
        spark, options.updates, schema.RESULT_UPDATES_SCHEMA, options.files_per_batch
    )
    return result_feed.start_feed_activity_stream(
        messages, options.work, options.every
    ).result()


@_register_command("follow-settlements", "forecasts", "updates", *_STREAM_OPTIONS)
def _stream_settlements(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Settle forecasts against the result feed."""
    forecasts = read_feed(
        spark, options.forecasts, schema.FORECASTS_SCHEMA, options.files_per_batch
    )
    messages = read_feed(
        spark, options.updates, schema.RESULT_UPDATES_SCHEMA, options.files_per_batch
    )
    return result_feed.start_settlements_stream(
        forecasts, messages, options.work, options.every
    ).result()


@_register_command("follow-team-form", "lines", *_STREAM_OPTIONS)
def _stream_team_form(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Keep every team's current form as result lines arrive."""
    lines = read_feed(
        spark, options.lines, schema.MATCH_RESULTS_SCHEMA, options.files_per_batch
    )
    return start_team_form_stream(lines, options.work, options.every).result()


@_register_command(
    "follow-requests", "requests", "features", "models", *_STREAM_OPTIONS
)
def _stream_requests(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Answer fixture requests as they arrive."""
    requests = read_feed(
        spark, options.requests, schema.FIXTURE_REQUESTS_SCHEMA, options.files_per_batch
    )
    return start_requests_stream(
        requests, options.features, options.models, options.work, options.every
    ).result()


@_register_command(
    "follow-predictions",
    "updates",
    "lines",
    "matches",
    "features",
    "models",
    *_STREAM_OPTIONS,
)
def _stream_predictions(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Keep matches, form and the predictions of upcoming fixtures current from the result feed."""
    messages = read_feed(
        spark, options.updates, schema.RESULT_UPDATES_SCHEMA, options.files_per_batch
    )
    folders = options.matches, options.features, options.models, options.work
    return follow_predictions(
        messages, spark.read.parquet(options.lines), *folders, options.every
    ).result()


@_register_command("query", "name", "data")
def _run_query(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    """Run a named query over a data folder."""
    return named_queries()[options.name](spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchform", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **_ARGUMENTS[argument_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchform").setLevel(logging.INFO)
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (FileNotFoundError, NoTrainingRows) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(
            _MAX_DISPLAY_ROWS, truncate=False, vertical=options.run is _analyse_fixture
        )
