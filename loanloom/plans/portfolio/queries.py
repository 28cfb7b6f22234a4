"""Publishing, scheduled jobs and portfolio reports over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.modelling import training
from loanloom.plans.portfolio import (
    dashboard,
    outcomes,
    publishing,
    reports,
    scheduled,
    what_if,
)
from loanloom.plans.portfolio.value_at_risk import simulate_value_at_risk
from loanloom.plans.warehouse import views
from loanloom.plans.warehouse.build import Load
from loanloom.schemas import (
    CLIENTS,
    LANDING_FILES,
    LOAN_DATES,
    LOAN_DEFAULTS,
    LOAN_RECOVERIES,
    LOANS,
    PAYMENTS,
    SCORE_UPLOADS,
    SCORES,
)
from loanloom.sources.database import Database
from loanloom.sources.extract import Extract
from loanloom.sources.storage import materialize
from loanloom.sources.warehouse import Tables, Warehouse, open_tables, open_trial

RUN_ID = "run-1"


def files_to_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's expected loss from the landing files, starting with an empty warehouse.

    Runs the full scheduled pipeline: raw load, warehouse build, training and publishing.
    Returns the expected-loss view with each loan's label, train/test assignment and payment
    features.
    """
    warehouse = Warehouse.trial(spark)
    losses = scheduled.run_pipeline(
        Extract(spark, data_dir).path(LANDING_FILES), warehouse, RUN_ID
    )
    return (
        losses.join(training.assign_train_test_split(warehouse.read(LOANS)), "loan_id")
        .join(views.LOAN_PAY_FEATURES.read(warehouse), "loan_id", "left")
        .select(
            *(
                "loan_id",
                "client_id",
                "default_flag",
                "n_instalments",
                "max_dpd",
                "in_test",
            ),
            *("pd", "ead", "lgd", "el"),
        )
    )


def new_application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, then score and stage only the new loans with the saved model.

    Runs between model retrainings and leaves existing scores unchanged. Returns one row per new
    loan; ``has_history`` indicates whether any payments contributed to its score.
    """
    extract, warehouse = open_trial(spark, data_dir)
    Load.of_feeds(extract, warehouse, RUN_ID).run()
    return scheduled.score_new_loans(warehouse, RUN_ID)


def scores_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the external scoring runs and return the resulting staging table.

    A run with a null or duplicate loan id, or a non-finite score, is rejected and logged. Each
    valid run atomically overwrites the table, so readers never see a mix of runs.
    """
    extract, warehouse = open_trial(spark, data_dir)
    publishing.publish_runs(warehouse, extract.read(SCORE_UPLOADS))
    return warehouse.read(SCORES).select("loan_id", "pd_score", "run_no")


def scores_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a database table with the staged scores twice, then read it back.

    Supports reporting tools that query a relational database, configured through
    ``spark.loanloom.database.url``. A single-process session may leave this unset to use an
    embedded database, which is not visible to other processes.
    """
    scores = open_tables(spark, data_dir).read(SCORES)
    database = Database.for_trial(spark)
    database.replace_scores(scores, SCORES.name)
    database.replace_scores(scores, SCORES.name)
    return database.read(
        SCORES.name, SCORES.key, database.even_cuts(scores, SCORES.key)
    )


def scored_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the modelling view and its scores to CSV twice, then read the export back.

    The export is for tools outside Spark and is lossless, except that empty strings are read back
    as null. Each export overwrites the previous one at the same path.
    """
    extract, warehouse = open_trial(spark, data_dir)
    scored_dataset = materialize(views.scored_dataset(extract))
    export = training.get_dataset_export(warehouse)
    export.write(scored_dataset)
    export.write(scored_dataset)
    return export.read(scored_dataset.schema)


def dashboard_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dashboard's fixed-path export, initially and after each scoring run.

    A published run refreshes the export; a rejected run leaves it unchanged. Metrics are read
    from the CSV files, as the dashboard would read them.
    """
    extract, warehouse = open_trial(spark, data_dir)
    export = training.get_dataset_export(warehouse)
    return dashboard.refresh_export_per_run(
        warehouse, extract.read(SCORE_UPLOADS), export
    )


def top_risk_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten loans most likely to default, with all their features.

    A sanity check for newly published scores. Ties are broken by ascending loan id, and unscored
    loans sort last.
    """
    return reports.get_top_risk_loans(open_tables(spark, data_dir))


def expected_loss_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure, expected loss and score coverage by product, region rating and education.

    Includes all subtotals, so a dashboard can drill down without scanning loans. ``level`` is the
    grouping id, which distinguishes a rolled-up dimension from a null value; 7 is the grand total.
    """
    return reports.cube(_read_exposures_with_clients(open_tables(spark, data_dir)))


def expected_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by expected loss and compute their cumulative share of the total.

    Shows how few loans account for a given share of the loss. Loans without a positive expected
    loss are excluded.
    """
    return reports.compute_loss_concentration(
        _read_exposures(open_tables(spark, data_dir))
    )


def segment_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten performing loans with the highest expected loss in each segment.

    A segment is a product and region rating pair. Maximum days past due and the missed payment
    count are included as context for contacting the client.
    """
    tables = open_tables(spark, data_dir)
    return reports.build_watchlist(
        _read_exposures_with_clients(tables), tables.read(PAYMENTS)
    )


def client_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure and expected loss by client.

    Credit limits apply to clients, and a default on one loan puts the client's other loans at risk.
    Returns one row per client with a loan.
    """
    return reports.aggregate_by_client(_read_exposures(open_tables(spark, data_dir)))


def expected_loss_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's expected loss under the base, adverse and severe scenarios.

    A downturn raises both the odds of default and the loss given default. Returns one row per
    product and scenario; use ``what_if.run_stress_scenarios`` for custom scenarios.
    """
    return what_if.run_stress_scenarios(_read_exposures(open_tables(spark, data_dir)))


def score_run_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how publishing each external scoring run would change risk flags and expected loss.

    Used to approve a run before it overwrites the staged scores. Returns one row per run, counting
    its validation failures or, if it is valid, the loans that would gain, change or lose a score.
    """
    tables = open_tables(spark, data_dir)
    return what_if.compute_publishing_impact(
        _read_exposures(tables), tables.read(SCORE_UPLOADS)
    )


def expected_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected loss with realized loss by product and application year.

    Three further totals successively substitute actual defaults, actual balances of settled cases,
    and their actual recoveries. The differences attribute the error to each assumption.
    """
    tables = open_tables(spark, data_dir)
    cases = outcomes.build_collection_cases(
        *map(tables.read, (LOANS, LOAN_DEFAULTS, LOAN_RECOVERIES))
    )
    return outcomes.backtest_expected_loss(
        _read_exposures(tables), tables.read(LOAN_DATES), cases
    )


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default rates by product, monthly vintage and months on book.

    Comparing cohorts at the same age shows whether newer loans default faster. Defaults without
    a date are excluded from the curves and counted in ``n_undated``.
    """
    tables = open_tables(spark, data_dir)
    return outcomes.compute_vintage_curves(
        *map(tables.read, (LOANS, LOAN_DATES, LOAN_DEFAULTS))
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate portfolio value at risk at the 50, 90, 95 and 99 percent confidence levels.

    Defaults are correlated through one systematic factor, so a downturn affects many loans at once.
    ``unexpected_loss`` is the amount that capital must cover beyond the expected loss.
    """
    return simulate_value_at_risk(
        views.expected_loss().over(open_tables(spark, data_dir))
    )


def _read_exposures(tables: Tables) -> DataFrame:
    return reports.compute_exposures(tables.read(LOANS), tables.read(SCORES))


def _read_exposures_with_clients(tables: Tables) -> DataFrame:
    return _read_exposures(tables).join(tables.read(CLIENTS), "client_id", "left")
